"""Reading raw feeds (Parquet folders, CSV folders) and storing tables."""
