-- Per instrument-day: quote count, longest gap between consecutive quotes, gaps over five minutes.
WITH gaps AS (
  SELECT trade_dt, symbol, exchange,
         epoch_us(event_tm) - epoch_us(lag(event_tm) OVER (
           PARTITION BY trade_dt, symbol, exchange
           ORDER BY event_tm, event_seq_nb NULLS FIRST, bid_pr NULLS FIRST, ask_pr NULLS FIRST)) AS gap
  FROM quotes
)
SELECT trade_dt, symbol, exchange, count(*) AS quote_count, max(gap) AS max_gap_us,
       count(*) FILTER (WHERE gap > 300000000) AS long_gaps
FROM gaps GROUP BY trade_dt, symbol, exchange
