"""Sources: JSON record arrays and headed CSV exports."""

from marquee.sources.csv import CATALOG_SCHEMA, RATINGS_SCHEMA, read_csv_table, write_csv_table
from marquee.sources.records import read_json_records

__all__ = ["CATALOG_SCHEMA", "RATINGS_SCHEMA", "read_csv_table", "read_json_records", "write_csv_table"]
