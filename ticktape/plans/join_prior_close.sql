-- Quotes with the close of the previous calendar day of their instrument.
WITH closes AS (
  SELECT trade_dt + 1 AS trade_dt, symbol, exchange, trade_pr AS close_pr
  FROM trades WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
)
SELECT q.trade_dt, q.symbol, q.exchange, q.event_tm, q.event_seq_nb, q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
       c.close_pr
FROM quotes q LEFT JOIN closes c ON q.trade_dt = c.trade_dt AND q.symbol = c.symbol AND q.exchange = c.exchange
