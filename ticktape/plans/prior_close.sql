-- Each instrument-day close, keyed by the next calendar day.
SELECT trade_dt + 1 AS trade_dt, symbol, exchange, trade_pr AS close_pr
FROM trades WHERE trade_pr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                           ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
