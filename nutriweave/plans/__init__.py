"""Food composition jobs and reports.

Each takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take `out_dir`;
see `nutriweave.sources.warehouse`. A `.sql` file next to a module holds the DuckDB reference query
for the function of the same name, and the tests check that their results match.
"""
