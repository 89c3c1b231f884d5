-- Lines of both feeds with their origin.
SELECT 'csv' AS feed, file_name, line_no, value FROM feed_csv
UNION ALL
SELECT 'json' AS feed, file_name, line_no, value FROM feed_json
