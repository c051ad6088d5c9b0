"""Writers: CSV with a byte-order mark, JSON arrays, JSON Lines, Parquet, partitioned
and clustered layouts.  Each writes to ``<output_dir>/<name>`` and replaces only
that folder, never the shared parent."""
