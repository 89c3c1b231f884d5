-- Non-empty feed line texts delivered more than once, with copies and distinct files.
WITH lines AS (SELECT file_name, value FROM feed_csv UNION ALL SELECT file_name, value FROM feed_json)
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM lines WHERE value <> '' GROUP BY value HAVING count(*) > 1
