-- The report of instrument SYMH on NYSE across all sessions.
WITH averaged AS (
  SELECT *, CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
  FROM trades WHERE symbol = 'SYMH' AND exchange = 'NYSE'
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY epoch_us(event_tm)
               RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
), means AS (
  SELECT DISTINCT trade_dt, symbol, exchange, event_tm, mov_avg_pr
  FROM averaged WHERE mov_avg_pr IS NOT NULL
), prices AS (
  SELECT trade_dt, symbol, exchange, event_tm, trade_pr
  FROM trades WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                             ORDER BY event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
), closes AS (
  SELECT trade_dt + 1 AS trade_dt, symbol, exchange, close_pr FROM (
    SELECT trade_dt, symbol, exchange, trade_pr AS close_pr FROM prices
    QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm DESC) = 1)
)
SELECT q.trade_dt, q.symbol, q.event_tm, q.event_seq_nb, q.exchange,
       q.bid_pr, q.bid_size, q.ask_pr, q.ask_size,
       p.trade_pr AS last_trade_pr, m.mov_avg_pr AS last_mov_avg_pr,
       q.bid_pr - c.close_pr AS bid_pr_mv, q.ask_pr - c.close_pr AS ask_pr_mv
FROM (SELECT * FROM quotes WHERE symbol = 'SYMH' AND exchange = 'NYSE') q
ASOF LEFT JOIN prices p ON q.trade_dt = p.trade_dt AND q.symbol = p.symbol AND q.exchange = p.exchange AND q.event_tm >= p.event_tm
ASOF LEFT JOIN means m ON q.trade_dt = m.trade_dt AND q.symbol = m.symbol AND q.exchange = m.exchange AND q.event_tm >= m.event_tm
LEFT JOIN closes c ON q.trade_dt = c.trade_dt AND q.symbol = c.symbol AND q.exchange = c.exchange
