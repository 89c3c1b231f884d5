-- Every quote with the best bid and offer across the latest state of each exchange of its symbol-day.
WITH positions AS (
  SELECT trade_dt, symbol, event_tm, event_seq_nb,
         dense_rank() OVER (PARTITION BY trade_dt, symbol ORDER BY event_tm, event_seq_nb NULLS FIRST) AS pos
  FROM (SELECT DISTINCT trade_dt, symbol, event_tm, event_seq_nb FROM quotes)
), states AS (
  SELECT q.trade_dt, q.symbol, q.exchange, p.pos, max(q.bid_pr) AS bb, min(q.ask_pr) AS bo
  FROM quotes q JOIN positions p
    ON q.trade_dt = p.trade_dt AND q.symbol = p.symbol AND q.event_tm = p.event_tm
   AND q.event_seq_nb IS NOT DISTINCT FROM p.event_seq_nb
  GROUP BY q.trade_dt, q.symbol, q.exchange, p.pos
), venues AS (SELECT DISTINCT trade_dt, symbol, exchange FROM quotes
), probes AS (
  SELECT p.*, v.exchange FROM positions p JOIN venues v ON p.trade_dt = v.trade_dt AND p.symbol = v.symbol
), looked AS (
  SELECT p.trade_dt, p.symbol, p.event_tm, p.event_seq_nb, s.bb, s.bo
  FROM probes p ASOF LEFT JOIN states s
    ON p.trade_dt = s.trade_dt AND p.symbol = s.symbol AND p.exchange = s.exchange AND p.pos >= s.pos
), best AS (
  SELECT trade_dt, symbol, event_tm, event_seq_nb, max(bb) AS nbb_pr, min(bo) AS nbo_pr
  FROM looked GROUP BY ALL
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange, q.bid_pr, q.ask_pr, b.nbb_pr, b.nbo_pr
FROM quotes q LEFT JOIN best b
  ON q.trade_dt = b.trade_dt AND q.symbol = b.symbol AND q.event_tm = b.event_tm
 AND q.event_seq_nb IS NOT DISTINCT FROM b.event_seq_nb
