"""Readers for the raw inputs and the warehouse."""

from roadwatch.sources.tables import read_source
from roadwatch.sources.files import ingest_raw_files, read_count_csv_shards, read_csv_shards, read_text_log
from roadwatch.sources.warehouse import Warehouse

__all__ = [
    "read_source",
    "ingest_raw_files",
    "read_count_csv_shards",
    "read_csv_shards",
    "read_text_log",
    "Warehouse",
]
