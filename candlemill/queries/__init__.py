"""Predefined reports and dry runs over a directory of input tables.

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Queries
that write use a scratch warehouse, so they never modify the inputs or a deployment. Each module
has a companion `<name>_sql` module with the equivalent DuckDB SQL, used as the reference in tests.
"""
