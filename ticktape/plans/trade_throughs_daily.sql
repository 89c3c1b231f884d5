-- Per instrument-day: trades, those judged against a best bid or offer, trade-throughs and their share.
WITH states AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, max(bid_pr) AS bb, min(ask_pr) AS bo
  FROM quotes GROUP BY trade_dt, symbol, exchange, event_tm, event_seq_nb
), latest_at_instant AS (
  SELECT * FROM states
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                             ORDER BY event_seq_nb DESC NULLS LAST) = 1
), venues AS (SELECT DISTINCT trade_dt, symbol, exchange FROM quotes
), probes AS (
  SELECT p.trade_dt, p.symbol, p.event_tm, v.exchange
  FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM trades) p
  JOIN venues v ON p.trade_dt = v.trade_dt AND p.symbol = v.symbol
), looked AS (
  SELECT p.trade_dt, p.symbol, p.event_tm, s.bb, s.bo
  FROM probes p ASOF LEFT JOIN latest_at_instant s
    ON p.trade_dt = s.trade_dt AND p.symbol = s.symbol AND p.exchange = s.exchange AND p.event_tm >= s.event_tm
), best AS (
  SELECT trade_dt, symbol, event_tm, max(bb) AS nbb_pr, min(bo) AS nbo_pr FROM looked GROUP BY ALL
), flagged AS (
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, b.nbb_pr, b.nbo_pr,
       CASE WHEN t.trade_pr > b.nbo_pr THEN 'above_offer' WHEN t.trade_pr < b.nbb_pr THEN 'below_bid' END AS through
FROM trades t LEFT JOIN best b ON t.trade_dt = b.trade_dt AND t.symbol = b.symbol AND t.event_tm = b.event_tm
)
SELECT trade_dt, symbol, exchange, count(*) AS trades,
       count(*) FILTER (WHERE trade_pr IS NOT NULL AND (nbb_pr IS NOT NULL OR nbo_pr IS NOT NULL)) AS judged,
       count(*) FILTER (WHERE through IS NOT NULL) AS throughs,
       CAST(count(*) FILTER (WHERE through IS NOT NULL) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE trade_pr IS NOT NULL AND (nbb_pr IS NOT NULL OR nbo_pr IS NOT NULL)), 0) AS share
FROM flagged GROUP BY trade_dt, symbol, exchange
