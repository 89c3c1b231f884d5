"""DuckDB SQL that states what some jobs return, kept as ``<job>.sql`` beside the catalog.

The SQL reads views named after the tables of a data folder (``trades``,
``quotes``, ``feed_csv``, ``feed_json``, ``job_tracker``) and is used by the tests
as an independent statement of each job's result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


# Entry points that return exactly what another job returns share its SQL.
SAME_RESULT = {
    "write_events": "ingest_feeds",
    "conform_events": "ingest_feeds",
    "write_report_day": "quote_trade_report_day",
    "filter_quote_rows": "quotes_with_last_trade",
    "asof_quote_trade": "quotes_with_last_trade",
    "price_movement": "quote_price_movement",
}


def duckdb_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every ``.sql`` file beside the catalog."""
    sql = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    sql.update({name: sql[same] for name, same in SAME_RESULT.items() if same in sql})
    return sql
