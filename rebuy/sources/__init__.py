"""Declared-schema readers and writers: Parquet tables, CSV files, workbook folders and versioned outputs."""
