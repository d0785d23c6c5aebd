"""Predefined queries over a retailer's data directory, which holds one Parquet table per name.

Each query takes a Spark session and that directory (`sf_dir`). It sets the business parameters,
such as the as-of date, and runs an operator or job on the full tables. Job output is written to a
new directory under `spark.checkpoint.dir`.

Each module has a companion `_sql` module with equivalent DuckDB SQL for its deterministic
queries. The tests compare the two.
"""
