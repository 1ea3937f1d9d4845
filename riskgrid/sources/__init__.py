"""Sources and sinks: declared schemas, Parquet and CSV access."""

from riskgrid.sources.schemas import TABLES
from riskgrid.sources.tables import csv_scan, csv_sink, nan_to_null, read_table, table_path

__all__ = ["TABLES", "csv_scan", "csv_sink", "nan_to_null", "read_table", "table_path"]
