-- Quotes that are new or different in the final report, compared with one made from what had arrived by the session's date.
WITH q AS (
  SELECT row_number() OVER () AS id, *, coalesce(CAST(arrival_tm AS DATE) <= trade_dt, true) AS known FROM quotes
), t AS (
  SELECT false AS first, * FROM trades
  UNION ALL SELECT true, * FROM trades WHERE coalesce(CAST(arrival_tm AS DATE) <= trade_dt, true)
), averaged AS (
  SELECT *, CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
  FROM t WINDOW w AS (PARTITION BY first, trade_dt, symbol, exchange ORDER BY epoch_us(event_tm)
                      RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
), means AS (
  SELECT DISTINCT first, trade_dt, symbol, exchange, event_tm, mov_avg_pr FROM averaged WHERE mov_avg_pr IS NOT NULL
), prices AS (
  SELECT first, trade_dt, symbol, exchange, event_tm, trade_pr FROM t WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY first, trade_dt, symbol, exchange, event_tm
                             ORDER BY event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
), served AS (
  SELECT false AS first, * REPLACE (trade_dt + 1 AS trade_dt) FROM trades
  UNION ALL SELECT true, * REPLACE (trade_dt + 1 AS trade_dt) FROM trades WHERE coalesce(CAST(arrival_tm AS DATE) <= trade_dt + 1, true)
), closes AS (
  SELECT first, trade_dt, symbol, exchange, trade_pr AS close_pr FROM served WHERE trade_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY first, trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC NULLS LAST, trade_pr DESC) = 1
), asked AS (
  SELECT q.*, f.first FROM q JOIN (SELECT false AS first UNION ALL SELECT true) f ON q.known OR NOT f.first
), reports AS (
  SELECT q.*, p.trade_pr AS last_trade_pr, m.mov_avg_pr AS last_mov_avg_pr,
         q.bid_pr - c.close_pr AS bid_pr_mv, q.ask_pr - c.close_pr AS ask_pr_mv
  FROM asked q
  ASOF LEFT JOIN prices p ON q.first = p.first AND q.trade_dt = p.trade_dt AND q.symbol = p.symbol AND q.exchange = p.exchange AND q.event_tm >= p.event_tm
  ASOF LEFT JOIN means m ON q.first = m.first AND q.trade_dt = m.trade_dt AND q.symbol = m.symbol AND q.exchange = m.exchange AND q.event_tm >= m.event_tm
  LEFT JOIN closes c ON q.first = c.first AND q.trade_dt = c.trade_dt AND q.symbol = c.symbol AND q.exchange = c.exchange
)
SELECT l.trade_dt, l.symbol, l.exchange, l.event_tm, l.event_seq_nb, CASE WHEN l.known THEN 'revised' ELSE 'added' END AS change,
       l.last_trade_pr, l.last_mov_avg_pr, l.bid_pr_mv, l.ask_pr_mv,
       f.last_trade_pr AS first_last_trade_pr, f.last_mov_avg_pr AS first_last_mov_avg_pr,
       f.bid_pr_mv AS first_bid_pr_mv, f.ask_pr_mv AS first_ask_pr_mv
FROM (FROM reports WHERE NOT first) l LEFT JOIN (FROM reports WHERE first) f ON l.id = f.id
WHERE NOT l.known OR l.last_trade_pr IS DISTINCT FROM f.last_trade_pr
   OR (l.last_mov_avg_pr IS DISTINCT FROM f.last_mov_avg_pr
       AND NOT coalesce(abs(l.last_mov_avg_pr - f.last_mov_avg_pr) <= 1e-9 * greatest(abs(l.last_mov_avg_pr), abs(f.last_mov_avg_pr)), false))
   OR l.bid_pr_mv IS DISTINCT FROM f.bid_pr_mv OR l.ask_pr_mv IS DISTINCT FROM f.ask_pr_mv
