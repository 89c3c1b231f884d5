-- The ten symbols of each session with the greatest share volume over all exchanges.
WITH v AS (SELECT trade_dt, symbol, sum(trade_size) AS volume FROM trades
           WHERE trade_size IS NOT NULL GROUP BY trade_dt, symbol),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_dt ORDER BY volume DESC, symbol) AS rank FROM v)
SELECT trade_dt, CAST(rank AS INTEGER) AS rank, symbol, volume FROM r WHERE rank <= 10
