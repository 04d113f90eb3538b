"""Readers: Parquet tables with declared schemas, CSV folders, the stress sheet CSV and rating workbooks."""
