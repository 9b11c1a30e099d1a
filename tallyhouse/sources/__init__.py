"""Sources and sinks: Parquet directories, incoming CSV files, CSV exports and JDBC databases."""
