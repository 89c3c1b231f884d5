-- Each trade sequence number reduced to its latest-arriving versions, exact copies collapsed.
WITH keyed AS (
  SELECT *, max(arrival_tm) OVER (PARTITION BY trade_dt, exchange, event_seq_nb) AS latest
  FROM trades WHERE event_seq_nb IS NOT NULL
)
SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, execution_id, trade_size
FROM keyed WHERE latest IS NULL OR arrival_tm = latest
UNION ALL
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, execution_id, trade_size
FROM trades WHERE event_seq_nb IS NULL
