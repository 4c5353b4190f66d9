"""Data sources and storage: schemas, Parquet exports, stage folders and the warehouse."""
