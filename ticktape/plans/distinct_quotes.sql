-- The quote store without exact repeats.
SELECT DISTINCT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, bid_pr, bid_size, ask_pr, ask_size
FROM quotes
