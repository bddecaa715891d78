"""Jobs and named queries over a folder of tables.

Each query function takes ``(spark, root)``, where ``root`` holds the input tables as
``<name>.parquet``, and returns a DataFrame. Where a query's result can be stated in
plain SQL, the module carries that statement as a constant named for what it computes;
the tests run it on DuckDB over the same tables and compare.
"""
