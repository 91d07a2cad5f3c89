"""Input readers and output writers for Parquet, CSV and JDBC."""
