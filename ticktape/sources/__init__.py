"""Readers: named tables of a data folder, raw feed text files and the dated stores."""

from ticktape.sources.feeds import read_feed_files, read_feed_table
from ticktape.sources.stores import read_store, read_table

__all__ = ["read_feed_files", "read_feed_table", "read_store", "read_table"]
