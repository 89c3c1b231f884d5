-- Quote and trade events that the load of session 2026-05-29 cannot type.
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
)
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size, execution_id, trade_size FROM events
WHERE partition IN ('Q', 'T') AND NOT coalesce((trade_dt IN ('2026-05-29') AND  (CASE WHEN regexp_full_match(event_tm, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') AND CAST(substr(event_tm, 12, 2) AS INTEGER) < 24 THEN TRY_CAST(CASE WHEN regexp_matches(event_tm, '(Z|[+-]\d{2}:\d{2})$') THEN event_tm ELSE event_tm || '+00:00' END AS TIMESTAMPTZ) END) IS NOT NULL AND coalesce(length(symbol) > 0, false) AND coalesce(length(exchange) > 0, false)), false)
