"""Output sinks: atomically published Parquet tables, grouped into a warehouse."""
