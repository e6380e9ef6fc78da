"""Batch jobs that apply operators to the input tables, using the series configured for this deployment.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also accept
`out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

A job module's companion `<module>_sql.py` defines the expected results in plain DuckDB SQL. The tests
validate the jobs against those reference queries.
"""
