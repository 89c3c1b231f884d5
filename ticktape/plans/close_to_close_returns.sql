-- Session-to-session returns from consecutive closes of each instrument.
WITH closes AS (
  SELECT trade_dt, symbol, exchange, trade_pr AS close_pr
  FROM trades WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
), prev AS (
  SELECT *, lag(trade_dt) OVER w AS prev_dt, lag(close_pr) OVER w AS prev_close_pr
  FROM closes WINDOW w AS (PARTITION BY symbol, exchange ORDER BY trade_dt)
)
SELECT trade_dt, symbol, exchange, close_pr, prev_dt, prev_close_pr,
       CASE WHEN prev_close_pr = 0 THEN NULL ELSE CAST(close_pr - prev_close_pr AS DOUBLE) / CAST(prev_close_pr AS DOUBLE) END AS ret
FROM prev WHERE prev_dt IS NOT NULL
