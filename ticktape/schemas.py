"""Declared schemas of every table the engine reads or writes.

Stores are always read with these schemas, never inferred, so a job sees the
same types whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(18, 6)
PRICE_DIFF = DecimalType(19, 6)

# Instrument-day: the unit that moving averages, carried values and closes never cross.
INSTRUMENT_DAY = ["trade_dt", "symbol", "exchange"]

# The 15 string columns of a normalized feed line, in storage order.
COMMON_EVENT_COLUMNS = [
    "trade_dt",
    "rec_type",
    "symbol",
    "exchange",
    "event_tm",
    "event_seq_nb",
    "arrival_tm",
    "trade_pr",
    "bid_pr",
    "bid_size",
    "ask_pr",
    "ask_size",
    "execution_id",
    "trade_size",
    "partition",
]

COMMON_EVENT_SCHEMA = StructType([StructField(c, StringType(), True) for c in COMMON_EVENT_COLUMNS])

FEED_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("value", StringType(), True),
    ]
)

TRADE_SCHEMA = StructType(
    [
        StructField("trade_dt", DateType(), True),
        StructField("symbol", StringType(), True),
        StructField("exchange", StringType(), True),
        StructField("event_tm", TimestampType(), True),
        StructField("event_seq_nb", LongType(), True),
        StructField("arrival_tm", TimestampType(), True),
        StructField("trade_pr", PRICE, True),
        StructField("execution_id", StringType(), True),
        StructField("trade_size", LongType(), True),
    ]
)

QUOTE_SCHEMA = StructType(
    [
        StructField("trade_dt", DateType(), True),
        StructField("symbol", StringType(), True),
        StructField("exchange", StringType(), True),
        StructField("event_tm", TimestampType(), True),
        StructField("event_seq_nb", LongType(), True),
        StructField("arrival_tm", TimestampType(), True),
        StructField("bid_pr", PRICE, True),
        StructField("bid_size", LongType(), True),
        StructField("ask_pr", PRICE, True),
        StructField("ask_size", LongType(), True),
    ]
)

TRADE_COLUMNS = [f.name for f in TRADE_SCHEMA.fields]
QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]

JOB_TRACKER_SCHEMA = StructType(
    [
        StructField("job_id", StringType(), True),
        StructField("job_status", StringType(), True),
        StructField("update_time", TimestampType(), True),
    ]
)

LOAD_AUDIT_SCHEMA = StructType(
    [
        StructField("job_id", StringType(), True),
        StructField("job_status", StringType(), True),
        StructField("update_time", TimestampType(), True),
        StructField("quote_rows", LongType(), True),
        StructField("trade_rows", LongType(), True),
        StructField("bad_rows", LongType(), True),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("trade_dt", DateType(), True),
        StructField("symbol", StringType(), True),
        StructField("event_tm", TimestampType(), True),
        StructField("event_seq_nb", LongType(), True),
        StructField("exchange", StringType(), True),
        StructField("bid_pr", PRICE, True),
        StructField("bid_size", LongType(), True),
        StructField("ask_pr", PRICE, True),
        StructField("ask_size", LongType(), True),
        StructField("last_trade_pr", PRICE, True),
        StructField("last_mov_avg_pr", DoubleType(), True),
        StructField("bid_pr_mv", PRICE_DIFF, True),
        StructField("ask_pr_mv", PRICE_DIFF, True),
    ]
)
REPORT_COLUMNS = [f.name for f in REPORT_SCHEMA.fields]

# Tables named in a data folder, with the schema each is read with.
TABLE_SCHEMAS = {
    "feed_csv": FEED_LINE_SCHEMA,
    "feed_json": FEED_LINE_SCHEMA,
    "trades": TRADE_SCHEMA,
    "quotes": QUOTE_SCHEMA,
    "job_tracker": JOB_TRACKER_SCHEMA,
    "load_audits": LOAD_AUDIT_SCHEMA,
}
