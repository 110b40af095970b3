"""Ready-made runs of every job and report, each a function of a session and a source folder.

They use the reporting dates in ``periods``. Those that load tables do so in a new scratch warehouse
and return what they read back from it. The ``*_sql`` modules state the same results independently,
in DuckDB's SQL over the source tables, for the tests to compare with.
"""
