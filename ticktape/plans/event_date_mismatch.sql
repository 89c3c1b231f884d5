-- Stored events whose event time falls on another UTC date than their session.
WITH r AS (
  SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb FROM trades
  UNION ALL
  SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb FROM quotes
)
SELECT * FROM r
WHERE DATE '1970-01-01' + CAST(floor(epoch_us(event_tm) / 86400000000) AS INTEGER) <> trade_dt
