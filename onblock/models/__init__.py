"""On-time performance models, with features built as DataFrames and training done in Spark ML."""
