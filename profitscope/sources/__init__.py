"""Readers for the raw sources and writers for the outputs."""

from profitscope.sources.raw import RAW_SCHEMAS, RawSources, read_raw

__all__ = ["RAW_SCHEMAS", "RawSources", "read_raw"]
