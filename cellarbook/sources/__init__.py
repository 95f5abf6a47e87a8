"""Readers and writers: raw Parquet extracts, named tables, CSV and spreadsheet workbooks."""
