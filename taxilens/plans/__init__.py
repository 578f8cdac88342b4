"""Reports. Each is a function of DataFrames, a ``run_*`` job that reads the
tables of a folder, and, where SQL can state the answer, a DuckDB query
over views named after the tables, used by the tests."""
