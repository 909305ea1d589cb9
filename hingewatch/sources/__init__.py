"""Reading and writing the project's tables: Parquet, CSV, JDBC and messages."""
