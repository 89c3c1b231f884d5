-- Each exchange's share of a symbol's trades per session.
WITH c AS (SELECT trade_dt, symbol, exchange, count(*) AS trade_count FROM trades GROUP BY ALL)
SELECT trade_dt, symbol, exchange, trade_count,
       CAST(trade_count AS DOUBLE) / sum(trade_count) OVER (PARTITION BY trade_dt, symbol) AS share
FROM c
