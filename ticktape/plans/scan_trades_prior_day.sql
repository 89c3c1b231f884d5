-- Trades of the calendar day before session 2026-05-28.
SELECT * FROM trades WHERE trade_dt = DATE '2026-05-27'
