-- Trade sequence numbers stored in more than one distinct version.
WITH v AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, execution_id, trade_size,
         count(*) AS copies
  FROM trades WHERE event_seq_nb IS NOT NULL
  GROUP BY ALL
)
SELECT trade_dt, exchange, event_seq_nb, sum(copies) AS rows, count(*) AS versions,
       min(trade_pr) AS min_trade_pr, max(trade_pr) AS max_trade_pr,
       min(arrival_tm) AS first_arrival_tm, max(arrival_tm) AS last_arrival_tm
FROM v GROUP BY trade_dt, exchange, event_seq_nb HAVING count(*) >= 2
