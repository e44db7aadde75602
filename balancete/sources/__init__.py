"""Readers and writers: Parquet tables, delivered files, archives, workbooks and CSV exports."""
