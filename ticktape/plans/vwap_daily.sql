-- Volume-weighted average price per instrument-day over priced trades with a positive size.
SELECT trade_dt, symbol, exchange, sum(trade_size) AS volume,
       CAST(sum(trade_pr * trade_size) AS DOUBLE) / sum(trade_size) AS vwap
FROM trades WHERE trade_pr IS NOT NULL AND trade_size > 0
GROUP BY trade_dt, symbol, exchange
