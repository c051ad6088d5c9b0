"""Readers: Parquet tables, order files of four formats, text files, JDBC, HTTP."""
