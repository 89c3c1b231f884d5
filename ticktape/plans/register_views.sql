-- Row counts of the tables, as read through views.
SELECT 'feed_csv' AS view_name, count(*) AS rows FROM feed_csv UNION ALL
SELECT 'feed_json', count(*) FROM feed_json UNION ALL
SELECT 'trades', count(*) FROM trades UNION ALL
SELECT 'quotes', count(*) FROM quotes UNION ALL
SELECT 'job_tracker', count(*) FROM job_tracker
