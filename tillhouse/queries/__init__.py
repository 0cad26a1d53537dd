"""Predefined queries over a directory that stores each input table as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that publish tables write to a
temporary lake and return the stored data; use the jobs in `tillhouse.plans` to persist the output.

Each module has a companion `<module>_sql` with equivalent DuckDB SQL, used as a reference in the tests.
"""
