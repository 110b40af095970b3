"""DataFrame operators shared by the loads and reports."""
