-- Trade rows stored more than once, with their number of copies.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, execution_id, trade_size,
       count(*) AS copies
FROM trades
GROUP BY trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, execution_id, trade_size
HAVING count(*) >= 2
