-- Two-sided quotes whose bid is at or above the offer.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, bid_pr, ask_pr,
       CASE WHEN bid_pr > ask_pr THEN 'crossed' ELSE 'locked' END AS state
FROM quotes WHERE bid_pr IS NOT NULL AND ask_pr IS NOT NULL AND bid_pr >= ask_pr
