-- Quotes of session 2026-05-28.
SELECT * FROM quotes WHERE trade_dt = DATE '2026-05-28'
