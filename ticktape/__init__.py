"""ticktape: a Spark engine for equity trade and quote data.

It normalizes mixed CSV and JSON exchange feeds into one event table, sets bad
records aside, audits each load, keeps typed trades and quotes as date-partitioned
Parquet stores, and reports every quote against the latest trade, that trade's
30-minute moving average and the previous close. Everything is a DataFrame
transformation on built-in Spark operators; reads and writes sit at the edges.
"""

__version__ = "0.1.0"
