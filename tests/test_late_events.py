"""Late events brought into existing stores, and rejected lines recovered, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import diff, rows_of_spark
from ticktape.operators.market import quote_trade_report
from ticktape.plans import catalog, eod, ingest, late
from ticktape.schemas import QUOTE_SCHEMA, TRADE_SCHEMA
from ticktape.sources.stores import read_store, read_table

D29 = dt.date(2026, 5, 29)


def _files(root: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_backfill_adds_each_late_event_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    run = catalog._Run(spark, "backfill-test")
    catalog._seed_stores(spark, data_dir, run)
    root = run.root.removeprefix("file:")
    ingest.write_events(ingest.events_with_bad_text(*catalog._feeds(spark, data_dir)), run.events)
    events = ingest.read_events(spark, run.events, ["Q", "T"])
    before, sessions = _files(f"{root}/store"), late.backfill_late_events(spark, events, run.trades, run.quotes, run.report, D29)
    after = _files(f"{root}/store")
    assert before.items() <= after.items()  # stored files stay as they are

    want, reach = {}, set()
    for kind, schema, typed in (("trades", TRADE_SCHEMA, eod.typed_trades), ("quotes", QUOTE_SCHEMA, eod.typed_quotes)):
        held = Counter(tuple(r) for r in read_table(spark, data_dir, kind).collect())
        due = Counter(tuple(r) for r in typed(events).where(F.col("trade_dt") < D29).collect())
        want[kind] = held | due  # the larger count of each row
        got = Counter(tuple(r) for r in read_store(spark, getattr(run, kind), schema).collect())
        assert got == want[kind] and due
        reach |= {r[0] + dt.timedelta(days=n) for r in due for n in ((0, 1) if kind == "trades" else (0,))}
    assert set(sessions) == reach

    full = quote_trade_report(spark.createDataFrame(list(want["quotes"].elements()), QUOTE_SCHEMA),
                              spark.createDataFrame(list(want["trades"].elements()), TRADE_SCHEMA)).where(F.col("trade_dt").isin(sessions))
    stored = spark.read.parquet(run.report)
    a, b = rows_of_spark(stored, full.columns), rows_of_spark(full, full.columns)
    assert a == b, diff(a, b)

    late.backfill_late_events(spark, events, run.trades, run.quotes, run.report, D29)  # a rerun adds nothing
    assert read_store(spark, run.trades, TRADE_SCHEMA).count() == sum(want["trades"].values())
    assert read_store(spark, run.quotes, QUOTE_SCHEMA).count() == sum(want["quotes"].values())


def _repaired(feed: str, value: str) -> str:
    """The line's text with its type, date and times spelt right."""
    def kind(x):
        return x.strip(" ").upper() if isinstance(x, str) and x.strip(" ").upper() in ("Q", "T") else x

    def date(x):
        return x.replace("/", "-") if isinstance(x, str) and re.fullmatch(r"\d{4}/\d{2}/\d{2}", x) else x

    def time(x):
        m = re.fullmatch(r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)", x) if isinstance(x, str) else None
        return f"{m[3]}-{m[1]}-{m[2]} {m[4]}" if m else x

    if feed == "csv":
        fields = value.split(",")
        for at, repair in ((0, date), (1, time), (2, kind), (4, time)):
            if at < len(fields):
                fields[at] = repair(fields[at])
        return ",".join(fields)
    try:
        doc = json.loads(value)
    except ValueError:
        return value
    if not isinstance(doc, dict):
        return value
    for key, repair in (("trade_dt", date), ("event_type", kind), ("event_tm", time), ("file_tm", time)):
        if key in doc:
            doc[key] = repair(doc[key])
    return json.dumps(doc)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_recovered_lines_are_those_that_load_once_their_text_is_repaired(spark, request, scratch, folder):
    csv_lines, json_lines = catalog._feeds(spark, request.getfixturevalue(folder))
    paths = [os.path.join(scratch, x) for x in ("rejected", "recovered", "quarantine")]
    late.recover_rejected_lines(spark, csv_lines, json_lines, *paths)
    rejected, got, left = (spark.read.parquet(p) for p in paths)
    texts = [(r.feed, r.file_name, r.line_no, _repaired(r.feed, r.value)) for r in rejected.collect()]
    repaired = spark.createDataFrame(texts, "feed string, file_name string, line_no bigint, value string")
    events = ingest.classified_lines(repaired.where("feed = 'csv'"), repaired.where("feed = 'json'"))
    want = (events.where(F.col("partition").isin("Q", "T") & eod.loadable())
            .select("feed", "file_name", "line_no", "rec_type", *eod.typed_columns()))
    a, b = rows_of_spark(got, want.columns), rows_of_spark(want, want.columns)
    assert a == b and a, diff(a, b)
    assert got.count() + left.count() == rejected.count() > 0
    assert got.join(left, ["feed", "file_name", "line_no"]).isEmpty()


def test_lines_are_split_without_decoding_them_in_the_filters(spark, small_dir):
    for part in late.split_by_load(ingest.classified_lines(*catalog._feeds(spark, small_dir))):
        plan = part.select(*ingest.ORIGIN_COLUMNS)._jdf.queryExecution().executedPlan().toString()
        filters = [x for x in plan.splitlines() if re.match(r"[\s:+\-*()\d]*Filter ", x)]
        assert filters and not [x for x in filters if "from_json" in x or "split(" in x]


def test_lines_without_text_and_odd_lines_are_each_on_one_side(spark):
    # Made up for the test: a sound line, an empty one, one without text and one cut short, each twice.
    texts = ["2026-05-28,2026-05-28 10:00:00,T,SYMA,2026-05-28 10:00:01,1,NYSE,5.0", "", None, '{"trade_dt": "2026-']
    rows = [("f", n, x) for n, x in enumerate(texts * 2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    loaded, rejected = late.split_by_load(ingest.classified_lines(lines, lines))
    assert sorted((r.feed, r.line_no) for r in loaded.collect()) == [("csv", 0), ("csv", 4)]
    assert rejected.count() == 14


def test_events_are_stored_without_a_shuffle_and_sessions_in_few_files(spark, small_dir):
    events = ingest.events_with_bad_text(*catalog._feeds(spark, small_dir))
    assert "Exchange" not in events._jdf.queryExecution().executedPlan().toString()
    run = catalog._Run(spark, "files")
    stages = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("store-events", "store events")
    ingest.write_events(events, run.events)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert all(len(stages.getJobInfo(j).stageIds) == 1 for j in stages.getJobIdsForGroup("store-events"))
    catalog._seed_stores(spark, small_dir, run)
    root = run.root.removeprefix("file:")
    for kind in ("trades", "quotes"):
        folders = Counter(os.path.dirname(f) for f in _files(f"{root}/store/{kind}"))
        assert len(folders) == 19 and max(folders.values()) == 1
