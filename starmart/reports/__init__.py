"""KPIs and analytical reports over a star schema, either stored in the warehouse or derived from the sources."""
