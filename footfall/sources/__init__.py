"""Readers, writers, typed loads and synthetic generators for the two inputs."""

from footfall.sources.schemas import (
    INTERACTION_COLUMNS,
    INTERACTIONS_SCHEMA,
    METADATA_COLUMNS,
    METADATA_SCHEMA,
)
from footfall.sources.files import (
    read_csv,
    read_parquet,
    write_csv,
    write_parquet,
)
from footfall.sources.typed import as_text_times, interactions_typed, metadata_typed

__all__ = [
    "INTERACTION_COLUMNS",
    "INTERACTIONS_SCHEMA",
    "as_text_times",
    "METADATA_COLUMNS",
    "METADATA_SCHEMA",
    "interactions_typed",
    "metadata_typed",
    "read_csv",
    "read_parquet",
    "write_csv",
    "write_parquet",
]
