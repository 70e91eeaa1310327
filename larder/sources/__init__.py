"""Readers for landed line tables, warehouse tables and schema contracts, and
the sinks that publish results (Avro, Parquet, text lines, catalog tables)."""
