"""Table readers and writers: Parquet tables, CSV, GeoJSON, HexJSON, archives."""
