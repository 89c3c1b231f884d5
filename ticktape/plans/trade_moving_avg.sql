-- Every trade with the mean price of its instrument-day over the trailing 30 minutes, both ends included.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       CASE WHEN count(trade_pr) OVER w = 0 THEN NULL
            ELSE CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w END AS mov_avg_pr
FROM trades
WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY epoch_us(event_tm)
             RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
