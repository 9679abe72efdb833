"""Data sources and sinks: Parquet tables, report folders, the report service and the warehouse."""
