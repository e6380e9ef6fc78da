"""Readers and writers for the input tables, per-symbol CSV files, the download cache and the bar store."""
