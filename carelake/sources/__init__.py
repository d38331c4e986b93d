"""Readers for the four raw feeds, as Parquet tables or delivered CSV files."""

from carelake.sources.feeds import (
    CLAIMS_SCHEMA,
    EXCLUSIONS_SCHEMA,
    FEED_SCHEMAS,
    PATIENTS_SCHEMA,
    PROCEDURES_SCHEMA,
    Feeds,
    read_feed,
    read_feeds,
)
from carelake.sources.csv import MissingColumnError, check_headers, read_csv_feed

__all__ = [
    "CLAIMS_SCHEMA",
    "EXCLUSIONS_SCHEMA",
    "FEED_SCHEMAS",
    "PATIENTS_SCHEMA",
    "PROCEDURES_SCHEMA",
    "Feeds",
    "MissingColumnError",
    "check_headers",
    "read_csv_feed",
    "read_feed",
    "read_feeds",
]
