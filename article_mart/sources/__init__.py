"""Sources and sinks: landed tables, CSV exports, the Parquet lake and JDBC."""
