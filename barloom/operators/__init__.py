"""DataFrame-to-DataFrame operators. They take DataFrames and column names and do not depend on storage paths."""
