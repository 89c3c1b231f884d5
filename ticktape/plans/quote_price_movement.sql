-- Every quote's bid and ask movement against its instrument's close on the previous calendar day.
WITH closes AS (
  SELECT trade_dt + 1 AS trade_dt, symbol, exchange, trade_pr AS close_pr
  FROM trades WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange, q.bid_pr, q.ask_pr, c.close_pr,
       q.bid_pr - c.close_pr AS bid_pr_mv, q.ask_pr - c.close_pr AS ask_pr_mv
FROM quotes q LEFT JOIN closes c
  ON q.trade_dt = c.trade_dt AND q.symbol = c.symbol AND q.exchange = c.exchange
