-- Quote and trade row counts per instrument-day and their ratio.
WITH q AS (SELECT trade_dt, symbol, exchange, count(*) AS n FROM quotes GROUP BY ALL),
     t AS (SELECT trade_dt, symbol, exchange, count(*) AS n FROM trades GROUP BY ALL)
SELECT coalesce(q.trade_dt, t.trade_dt) AS trade_dt, coalesce(q.symbol, t.symbol) AS symbol,
       coalesce(q.exchange, t.exchange) AS exchange,
       coalesce(q.n, 0) AS quote_rows, coalesce(t.n, 0) AS trade_rows,
       CASE WHEN coalesce(t.n, 0) = 0 THEN NULL ELSE CAST(coalesce(q.n, 0) AS DOUBLE) / t.n END AS ratio
FROM q FULL OUTER JOIN t ON q.trade_dt = t.trade_dt AND q.symbol = t.symbol AND q.exchange = t.exchange
