-- The ten instrument-days of each session with the largest absolute close-to-close return.
WITH closes AS (
  SELECT trade_dt, symbol, exchange, trade_pr AS close_pr
  FROM trades WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
), prev AS (
  SELECT *, lag(trade_dt) OVER w AS prev_dt, lag(close_pr) OVER w AS prev_close_pr
  FROM closes WINDOW w AS (PARTITION BY symbol, exchange ORDER BY trade_dt)
), returns AS (
  SELECT trade_dt, symbol, exchange, close_pr, prev_close_pr,
         CASE WHEN prev_close_pr = 0 THEN NULL
              ELSE CAST(close_pr AS DOUBLE) / CAST(prev_close_pr AS DOUBLE) - 1 END AS ret
  FROM prev WHERE prev_dt IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_dt ORDER BY abs(ret) DESC, symbol, exchange) AS rank
  FROM returns WHERE ret IS NOT NULL
)
SELECT trade_dt, CAST(rank AS INTEGER) AS rank, symbol, exchange, close_pr, prev_close_pr, ret
FROM ranked WHERE rank <= 10
