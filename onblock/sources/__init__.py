"""Sources and sinks: CSV files, Parquet tables, the layer catalog and JDBC databases."""
