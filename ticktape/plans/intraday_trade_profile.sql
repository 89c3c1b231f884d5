-- Each symbol's trades by 30-minute UTC time-of-day slice across all sessions.
WITH b AS (
  SELECT symbol,
         CAST(floor((epoch_us(event_tm) % 86400000000 + 86400000000) % 86400000000 / 60000000) AS INTEGER) AS m
  FROM trades
), c AS (
  SELECT symbol, printf('%02d:%02d', (m - m % 30) // 60, (m - m % 30) % 60) AS bucket, count(*) AS trade_count
  FROM b GROUP BY ALL
)
SELECT symbol, bucket, trade_count,
       CAST(trade_count AS DOUBLE) / sum(trade_count) OVER (PARTITION BY symbol) AS share
FROM c
