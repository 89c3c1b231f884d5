-- One 15-column common event per JSON feed line.
WITH json_doc AS (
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
)
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size, execution_id, trade_size, partition FROM json_events
