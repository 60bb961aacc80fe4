"""Writers of report tables: CSV in the report dialect, Parquet datasets, upserts."""
