"""Data sources for catalogs and rows: Parquet folders, text exports and databases."""
