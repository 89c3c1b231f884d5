-- Stored events that arrived on a UTC date after their session, with the delay in microseconds.
WITH r AS (
  SELECT 'T' AS rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm FROM trades
  UNION ALL
  SELECT 'Q', trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm FROM quotes
)
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm,
       epoch_us(arrival_tm) - epoch_us(event_tm) AS delay_us
FROM r
WHERE arrival_tm IS NOT NULL
  AND DATE '1970-01-01' + CAST(floor(epoch_us(arrival_tm) / 86400000000) AS INTEGER) > trade_dt
