-- Every quote with the number of exchanges that have quoted its symbol-day by then and the age of the oldest latest update.
WITH positions AS (
  SELECT trade_dt, symbol, event_tm, event_seq_nb,
         dense_rank() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm, event_seq_nb NULLS FIRST) AS pos
  FROM (SELECT DISTINCT trade_dt, symbol, event_tm, event_seq_nb FROM quotes)
), states AS (
  SELECT DISTINCT q.trade_dt, q.symbol, q.exchange, p.pos, q.event_tm AS tm
  FROM quotes q JOIN positions p
    ON q.trade_dt = p.trade_dt AND q.symbol = p.symbol AND q.event_tm = p.event_tm
   AND q.event_seq_nb IS NOT DISTINCT FROM p.event_seq_nb
), venues AS (SELECT DISTINCT trade_dt, symbol, exchange FROM quotes
), probes AS (
  SELECT p.*, v.exchange FROM positions p JOIN venues v ON p.trade_dt = v.trade_dt AND p.symbol = v.symbol
), looked AS (
  SELECT p.trade_dt, p.symbol, p.event_tm, p.event_seq_nb, s.tm
  FROM probes p ASOF LEFT JOIN states s
    ON p.trade_dt = s.trade_dt AND p.symbol = s.symbol AND p.exchange = s.exchange AND p.pos >= s.pos
), summary AS (
  SELECT trade_dt, symbol, event_tm, event_seq_nb, count(tm) AS venues,
         max(epoch_us(event_tm) - epoch_us(tm)) AS max_stale_us
  FROM looked GROUP BY ALL
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange, s.venues, s.max_stale_us
FROM quotes q LEFT JOIN summary s
  ON q.trade_dt = s.trade_dt AND q.symbol = s.symbol AND q.event_tm = s.event_tm
 AND q.event_seq_nb IS NOT DISTINCT FROM s.event_seq_nb
