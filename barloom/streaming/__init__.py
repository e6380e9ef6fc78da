"""Structured Streaming jobs that incrementally update output tables.

Each `StreamJob` accepts any stream with the expected schema. The accompanying `(spark, data_dir)`
functions replay an input table through the job in several batches and return the final table.
"""
