"""Latest job outcome per run date, on made-up status rows including odd ids."""

from __future__ import annotations

import datetime as dt

from ticktape.operators.status import job_latest_status
from ticktape.schemas import JOB_TRACKER_SCHEMA

UTC = dt.timezone.utc


def test_latest_status(spark):
    t1, t2 = dt.datetime(2026, 5, 29, 20, 0, tzinfo=UTC), dt.datetime(2026, 5, 29, 21, 0, tzinfo=UTC)
    rows = [
        ("Data_Ingestion0421720260529", "Failed Data Ingestion.", t1),
        ("Data_Ingestion0999920260529", "Successful Data Ingestion.", t2),
        ("EOD_Load0421720260529", "SUCCESS", t1),
        ("EOD_Load0421720260529", "FAILED", t1),              # tie in time: greatest text wins
        ("EOD_Load0421720260528", "processing CSV files", t1),
        ("SHORT20260529", "Successful", t1),                  # nothing left of the name
        ("X", "FAILED", t1),                                  # no run date
    ]
    got = {(r.job_name, r.run_date): r for r in job_latest_status(spark.createDataFrame(rows, JOB_TRACKER_SCHEMA)).collect()}
    d29, d28 = dt.date(2026, 5, 29), dt.date(2026, 5, 28)
    ing = got[("Data_Ingestion", d29)]
    assert (ing.runs, ing.job_status, ing.succeeded) == (2, "Successful Data Ingestion.", True)
    eod = got[("EOD_Load", d29)]
    assert (eod.runs, eod.job_status, eod.succeeded) == (2, "SUCCESS", True)
    assert got[("EOD_Load", d28)].succeeded is False
    assert got[("", d29)].succeeded is True
    assert got[("", None)].job_status == "FAILED"
