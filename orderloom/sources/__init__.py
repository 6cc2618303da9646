"""Data sources and sinks: Parquet extracts, CSV deliveries and the warehouse."""
