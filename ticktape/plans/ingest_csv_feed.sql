-- One 15-column common event per CSV feed line.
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
)
SELECT trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, bid_size, ask_pr, ask_size, execution_id, trade_size, partition FROM csv_events
