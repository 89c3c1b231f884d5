-- Quoted spread statistics per instrument-day over two-sided quotes.
SELECT trade_dt, symbol, exchange, count(*) AS quote_count,
       avg(CAST(ask_pr - bid_pr AS DOUBLE)) AS avg_spread,
       min(ask_pr - bid_pr) AS min_spread, max(ask_pr - bid_pr) AS max_spread,
       count(*) FILTER (WHERE bid_pr > ask_pr) AS crossed_count
FROM quotes WHERE bid_pr IS NOT NULL AND ask_pr IS NOT NULL
GROUP BY trade_dt, symbol, exchange
