"""Ready-made queries over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the tables as ``<name>.parquet``. Queries that take a
process month use the default month of ``tallyframe.config``. Beside each query stands,
where one can state its result, a DuckDB SQL text of the same result over the same tables,
used by the test suite.
"""
