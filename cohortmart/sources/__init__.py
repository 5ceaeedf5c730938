"""Where data comes from and goes to: raw Parquet tables, CSV files and the layered warehouse."""
