-- Every ingestion run with the change of its counts from the latest earlier run of the job that has one.
WITH runs AS (
  SELECT *, left(job_id, greatest(length(job_id) - 13, 0)) AS job_name FROM load_audits
)
SELECT r.job_id, r.job_name, r.job_status, r.update_time, r.quote_rows, r.trade_rows, r.bad_rows,
       r.quote_rows - (SELECT arg_max(e.quote_rows, (e.update_time, e.job_id)) FROM runs e WHERE e.job_name = r.job_name
                       AND (e.update_time, e.job_id) < (r.update_time, r.job_id) AND e.quote_rows IS NOT NULL) AS quote_change,
       r.trade_rows - (SELECT arg_max(e.trade_rows, (e.update_time, e.job_id)) FROM runs e WHERE e.job_name = r.job_name
                       AND (e.update_time, e.job_id) < (r.update_time, r.job_id) AND e.trade_rows IS NOT NULL) AS trade_change,
       r.bad_rows - (SELECT arg_max(e.bad_rows, (e.update_time, e.job_id)) FROM runs e WHERE e.job_name = r.job_name
                     AND (e.update_time, e.job_id) < (r.update_time, r.job_id) AND e.bad_rows IS NOT NULL) AS bad_change
FROM runs r
