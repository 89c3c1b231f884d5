-- Every trade with the last quote of its instrument-day at or before it.
WITH last_at_instant AS (
  SELECT trade_dt, symbol, exchange, event_tm AS quote_tm, bid_pr, ask_pr
  FROM quotes
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                             ORDER BY event_seq_nb DESC NULLS LAST, bid_pr DESC NULLS LAST,
                                      ask_pr DESC NULLS LAST) = 1
)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, t.trade_size,
       q.quote_tm, q.bid_pr, q.ask_pr
FROM trades t ASOF LEFT JOIN last_at_instant q
  ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm >= q.quote_tm
