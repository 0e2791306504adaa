"""Reading inputs and writing table states: Parquet tables, CSV feeds and extracts."""
