-- The report of session 2026-05-29 over the stores after the nightly load of the feeds.
WITH csv_split AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS f FROM feed_csv
), csv_kind AS (
  SELECT *, CASE WHEN f[3] = 'Q' AND len(f) >= 11 THEN 'Q' WHEN f[3] = 'T' AND len(f) >= 8 THEN 'T' END AS kind
  FROM csv_split
), csv_events AS (
  SELECT file_name, line_no, value,
         CASE WHEN kind IS NOT NULL THEN f[1] END AS trade_dt,
         kind AS rec_type,
         CASE WHEN kind IS NOT NULL THEN f[4] END AS symbol,
         CASE WHEN kind IS NOT NULL THEN f[7] END AS exchange,
         CASE WHEN kind IS NOT NULL THEN f[2] END AS event_tm,
         CASE WHEN kind IS NOT NULL THEN f[6] END AS event_seq_nb,
         CASE WHEN kind IS NOT NULL THEN f[5] END AS arrival_tm,
         CASE kind WHEN 'Q' THEN '-' WHEN 'T' THEN f[8] END AS trade_pr,
         CASE kind WHEN 'Q' THEN f[8] WHEN 'T' THEN '-' END AS bid_pr,
         CASE kind WHEN 'Q' THEN f[9] WHEN 'T' THEN '-' END AS bid_size,
         CASE kind WHEN 'Q' THEN f[10] WHEN 'T' THEN '-' END AS ask_pr,
         CASE kind WHEN 'Q' THEN f[11] WHEN 'T' THEN '-' END AS ask_size,
         CASE WHEN kind IS NOT NULL THEN 'NA' END AS execution_id,
         CASE WHEN kind IS NOT NULL THEN 'NA' END AS trade_size,
         coalesce(kind, 'B') AS partition
  FROM csv_kind
), json_doc AS (
  SELECT file_name, line_no, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS doc
  FROM feed_json
), json_kind AS (
  SELECT *, CASE
    WHEN doc->>'$.event_type' = 'Q' AND list_has_all(json_keys(doc), ['trade_dt', 'event_type', 'symbol',
         'exchange', 'event_tm', 'event_seq_nb', 'file_tm', 'bid_pr', 'bid_size', 'ask_pr', 'ask_size']) THEN 'Q'
    WHEN doc->>'$.event_type' = 'T' AND list_has_all(json_keys(doc), ['trade_dt', 'event_type', 'symbol',
         'exchange', 'event_tm', 'event_seq_nb', 'file_tm', 'price', 'execution_id', 'size']) THEN 'T' END AS kind
  FROM json_doc
), json_events AS (
  SELECT file_name, line_no, value,
         CASE WHEN kind IS NOT NULL THEN doc->>'$.trade_dt' END AS trade_dt,
         kind AS rec_type,
         CASE WHEN kind IS NOT NULL THEN doc->>'$.symbol' END AS symbol,
         CASE WHEN kind IS NOT NULL THEN doc->>'$.exchange' END AS exchange,
         CASE WHEN kind IS NOT NULL THEN doc->>'$.event_tm' END AS event_tm,
         CASE WHEN kind IS NOT NULL THEN doc->>'$.event_seq_nb' END AS event_seq_nb,
         CASE WHEN kind IS NOT NULL THEN doc->>'$.file_tm' END AS arrival_tm,
         CASE kind WHEN 'Q' THEN '-' WHEN 'T' THEN doc->>'$.price' END AS trade_pr,
         CASE kind WHEN 'Q' THEN doc->>'$.bid_pr' WHEN 'T' THEN '-' END AS bid_pr,
         CASE kind WHEN 'Q' THEN doc->>'$.bid_size' WHEN 'T' THEN '-' END AS bid_size,
         CASE kind WHEN 'Q' THEN doc->>'$.ask_pr' WHEN 'T' THEN '-' END AS ask_pr,
         CASE kind WHEN 'Q' THEN doc->>'$.ask_size' WHEN 'T' THEN '-' END AS ask_size,
         CASE kind WHEN 'Q' THEN '-' WHEN 'T' THEN doc->>'$.execution_id' END AS execution_id,
         CASE kind WHEN 'Q' THEN '-' WHEN 'T' THEN doc->>'$.size' END AS trade_size,
         coalesce(kind, 'B') AS partition
  FROM json_kind
), events AS (
  SELECT 'csv' AS feed, * FROM csv_events UNION ALL SELECT 'json' AS feed, * FROM json_events
),
store_trades AS (
  SELECT * FROM trades WHERE trade_dt <> DATE '2026-05-29'
  UNION ALL
  SELECT CAST(trade_dt AS DATE) AS trade_dt, symbol, exchange, (CASE WHEN regexp_full_match(event_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(event_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(event_tm, '(Z|[+-]\d{2}:\d{2})$') THEN event_tm ELSE event_tm || '+00:00' END AS TIMESTAMPTZ) END) AS event_tm, (CASE WHEN regexp_full_match(trim((CASE WHEN event_seq_nb IN ('-', 'NA') THEN NULL ELSE event_seq_nb END)), '[+-]?\d+') THEN TRY_CAST((CASE WHEN event_seq_nb IN ('-', 'NA') THEN NULL ELSE event_seq_nb END) AS BIGINT) END) AS event_seq_nb, (CASE WHEN regexp_full_match(arrival_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(arrival_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(arrival_tm, '(Z|[+-]\d{2}:\d{2})$') THEN arrival_tm ELSE arrival_tm || '+00:00' END AS TIMESTAMPTZ) END) AS arrival_tm,
       TRY_CAST((CASE WHEN trade_pr IN ('-', 'NA') THEN NULL ELSE trade_pr END) AS DECIMAL(18,6)) AS trade_pr, (CASE WHEN execution_id IN ('-', 'NA') THEN NULL ELSE execution_id END) AS execution_id, (CASE WHEN regexp_full_match(trim((CASE WHEN trade_size IN ('-', 'NA') THEN NULL ELSE trade_size END)), '[+-]?\d+') THEN TRY_CAST((CASE WHEN trade_size IN ('-', 'NA') THEN NULL ELSE trade_size END) AS BIGINT) END) AS trade_size
FROM events WHERE partition = 'T' AND trade_dt IN ('2026-05-29') AND  (CASE WHEN regexp_full_match(event_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(event_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(event_tm, '(Z|[+-]\d{2}:\d{2})$') THEN event_tm ELSE event_tm || '+00:00' END AS TIMESTAMPTZ) END) IS NOT NULL AND coalesce(length(symbol) > 0, false) AND coalesce(length(exchange) > 0, false)
), store_quotes AS (
  SELECT * FROM quotes WHERE trade_dt <> DATE '2026-05-29'
  UNION ALL
  SELECT CAST(trade_dt AS DATE) AS trade_dt, symbol, exchange, (CASE WHEN regexp_full_match(event_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(event_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(event_tm, '(Z|[+-]\d{2}:\d{2})$') THEN event_tm ELSE event_tm || '+00:00' END AS TIMESTAMPTZ) END) AS event_tm, (CASE WHEN regexp_full_match(trim((CASE WHEN event_seq_nb IN ('-', 'NA') THEN NULL ELSE event_seq_nb END)), '[+-]?\d+') THEN TRY_CAST((CASE WHEN event_seq_nb IN ('-', 'NA') THEN NULL ELSE event_seq_nb END) AS BIGINT) END) AS event_seq_nb, (CASE WHEN regexp_full_match(arrival_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(arrival_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(arrival_tm, '(Z|[+-]\d{2}:\d{2})$') THEN arrival_tm ELSE arrival_tm || '+00:00' END AS TIMESTAMPTZ) END) AS arrival_tm,
       TRY_CAST((CASE WHEN bid_pr IN ('-', 'NA') THEN NULL ELSE bid_pr END) AS DECIMAL(18,6)) AS bid_pr, (CASE WHEN regexp_full_match(trim((CASE WHEN bid_size IN ('-', 'NA') THEN NULL ELSE bid_size END)), '[+-]?\d+') THEN TRY_CAST((CASE WHEN bid_size IN ('-', 'NA') THEN NULL ELSE bid_size END) AS BIGINT) END) AS bid_size, TRY_CAST((CASE WHEN ask_pr IN ('-', 'NA') THEN NULL ELSE ask_pr END) AS DECIMAL(18,6)) AS ask_pr, (CASE WHEN regexp_full_match(trim((CASE WHEN ask_size IN ('-', 'NA') THEN NULL ELSE ask_size END)), '[+-]?\d+') THEN TRY_CAST((CASE WHEN ask_size IN ('-', 'NA') THEN NULL ELSE ask_size END) AS BIGINT) END) AS ask_size
FROM events WHERE partition = 'Q' AND trade_dt IN ('2026-05-29') AND  (CASE WHEN regexp_full_match(event_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(event_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(event_tm, '(Z|[+-]\d{2}:\d{2})$') THEN event_tm ELSE event_tm || '+00:00' END AS TIMESTAMPTZ) END) IS NOT NULL AND coalesce(length(symbol) > 0, false) AND coalesce(length(exchange) > 0, false)
), averaged AS (
  SELECT *, CAST(sum(trade_pr) OVER w AS DOUBLE) / count(trade_pr) OVER w AS mov_avg_pr
  FROM store_trades
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY epoch_us(event_tm)
               RANGE BETWEEN 1800000000 PRECEDING AND CURRENT ROW)
), means AS (
  SELECT DISTINCT trade_dt, symbol, exchange, event_tm, mov_avg_pr
  FROM averaged WHERE mov_avg_pr IS NOT NULL
), prices AS (
  SELECT trade_dt, symbol, exchange, event_tm, trade_pr
  FROM store_trades WHERE trade_pr IS NOT NULL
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
FROM (SELECT * FROM store_quotes WHERE trade_dt = DATE '2026-05-29') q
ASOF LEFT JOIN prices p ON q.trade_dt = p.trade_dt AND q.symbol = p.symbol AND q.exchange = p.exchange AND q.event_tm >= p.event_tm
ASOF LEFT JOIN means m ON q.trade_dt = m.trade_dt AND q.symbol = m.symbol AND q.exchange = m.exchange AND q.event_tm >= m.event_tm
LEFT JOIN closes c ON q.trade_dt = c.trade_dt AND q.symbol = c.symbol AND q.exchange = c.exchange
