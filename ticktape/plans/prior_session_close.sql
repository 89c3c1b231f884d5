-- For each quoted instrument-day, the close of the latest earlier session that has one.
WITH closes AS (
  SELECT trade_dt, symbol, exchange, trade_pr AS close_pr
  FROM trades WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
), quoted AS (SELECT DISTINCT trade_dt, symbol, exchange FROM quotes)
SELECT q.trade_dt, q.symbol, q.exchange, c.trade_dt AS prior_dt, c.close_pr
FROM quoted q ASOF JOIN closes c
  ON q.symbol = c.symbol AND q.exchange = c.exchange AND q.trade_dt > c.trade_dt
