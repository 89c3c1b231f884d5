-- Mean effective spread, realized spread and price impact of each instrument-day's trades.
WITH mids AS (
  SELECT trade_dt, symbol, exchange, event_tm AS quote_tm, bid_pr + ask_pr AS both
  FROM quotes WHERE bid_pr IS NOT NULL AND ask_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                             ORDER BY event_seq_nb DESC NULLS LAST, bid_pr DESC, ask_pr DESC) = 1
), prints AS (
  SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm + INTERVAL 5 MINUTE AS later_tm, 2 * t.trade_pr AS twice, m.both AS m
  FROM trades t ASOF JOIN mids m
    ON t.trade_dt = m.trade_dt AND t.symbol = m.symbol AND t.exchange = m.exchange AND t.event_tm >= m.quote_tm
  WHERE t.trade_pr IS NOT NULL
), both_times AS (
  SELECT p.*, sign(p.twice - p.m) AS side, n.both AS n
  FROM prints p ASOF JOIN mids n
    ON p.trade_dt = n.trade_dt AND p.symbol = n.symbol AND p.exchange = n.exchange AND p.later_tm >= n.quote_tm
)
SELECT trade_dt, symbol, exchange, count(*) AS trade_count,
       CAST(sum(side * (twice - m)) AS DOUBLE) / count(*) AS avg_effective_spread,
       CAST(sum(side * (twice - n)) AS DOUBLE) / count(*) AS avg_realized_spread,
       CAST(sum(side * (n - m)) AS DOUBLE) / count(*) AS avg_price_impact
FROM both_times GROUP BY ALL
