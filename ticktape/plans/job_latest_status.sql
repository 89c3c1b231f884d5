-- Latest outcome of each job and run date in the insert-only status table.
WITH runs AS (
  SELECT CASE WHEN length(job_id) >= 13 THEN left(job_id, length(job_id) - 13) ELSE '' END AS job_name,
         CAST(try_strptime(right(job_id, 8), '%Y%m%d') AS DATE) AS run_date,
         job_status, update_time
  FROM job_tracker
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY job_name, run_date) AS runs,
         row_number() OVER (PARTITION BY job_name, run_date ORDER BY update_time DESC, job_status DESC) AS rn
  FROM runs
)
SELECT job_name, run_date, runs, job_status, update_time,
       (starts_with(job_status, 'Successful') OR job_status = 'SUCCESS') AS succeeded
FROM ranked WHERE rn = 1
