-- Every two-sided quote's midpoint and the trailing 30-minute mean of midpoints of its instrument-day.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb,
       CAST(bid_pr + ask_pr AS DOUBLE) / 2 AS mid_pr,
       CAST(sum(bid_pr + ask_pr) OVER w AS DOUBLE) / (2 * count(*) OVER w) AS mov_avg_mid
FROM quotes WHERE bid_pr IS NOT NULL AND ask_pr IS NOT NULL
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY epoch_us(event_tm)
             RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
