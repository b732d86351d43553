"""Spark data source for web archives (WARC 1.1), with helpers for reading and writing pages."""

from arcloom.llm.warc.pages import read_pages, write_pages
from arcloom.llm.warc.source import read_records, register

__all__ = ["read_pages", "read_records", "register", "write_pages"]
