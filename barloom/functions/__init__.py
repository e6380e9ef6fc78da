"""Spark SQL expression helpers and numerical routines that have no Spark built-in."""
