-- The timeline with the last trade moving average at or before every row.
WITH averaged AS (
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       CASE WHEN count(trade_pr) OVER w = 0 THEN NULL
            ELSE CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w END AS mov_avg_pr
FROM trades
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY epoch_us(event_tm)
             RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
), timeline AS (
  SELECT trade_dt, 'T' AS rec_type, symbol, event_tm, event_seq_nb, exchange,
         CAST(NULL AS DECIMAL(18,6)) AS bid_pr, CAST(NULL AS BIGINT) AS bid_size,
         CAST(NULL AS DECIMAL(18,6)) AS ask_pr, CAST(NULL AS BIGINT) AS ask_size, trade_pr, mov_avg_pr
  FROM averaged
  UNION ALL
  SELECT trade_dt, 'Q', symbol, event_tm, event_seq_nb, exchange, bid_pr, bid_size, ask_pr, ask_size,
         NULL, NULL
  FROM quotes
), carried AS (
  SELECT *,
         last_value(trade_pr IGNORE NULLS) OVER w AS last_trade_pr,
         last_value(mov_avg_pr IGNORE NULLS) OVER w AS last_mov_avg_pr
  FROM timeline
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange
               ORDER BY event_tm, CASE WHEN rec_type = 'T' THEN 0 ELSE 1 END, event_seq_nb NULLS FIRST,
                        trade_pr NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT * EXCLUDE (last_trade_pr) FROM carried
