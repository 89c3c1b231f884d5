-- The trade columns the report reads.
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr FROM trades
