-- 30-minute OHLC bars per instrument-day, aligned to the UTC clock.
WITH barred AS (
  SELECT *, to_timestamp(floor(epoch_us(event_tm) / 1800000000) * 1800) AS bar_start
  FROM trades WHERE trade_pr IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY trade_dt, symbol, exchange, bar_start
                            ORDER BY event_tm, event_seq_nb NULLS FIRST, trade_pr) AS first_rank,
         row_number() OVER (PARTITION BY trade_dt, symbol, exchange, bar_start
                            ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) AS last_rank
  FROM barred
)
SELECT trade_dt, symbol, exchange, bar_start,
       max(CASE WHEN first_rank = 1 THEN trade_pr END) AS open_pr,
       max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
       max(CASE WHEN last_rank = 1 THEN trade_pr END) AS close_pr,
       count(*) AS trade_count, sum(trade_size) AS volume
FROM ranked GROUP BY trade_dt, symbol, exchange, bar_start
