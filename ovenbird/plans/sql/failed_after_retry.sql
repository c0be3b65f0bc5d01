-- failed_after_retry
SELECT dag_id, task_id, run_id, count(DISTINCT try_number) AS tries_failed,
       max(try_number) AS last_try, min(ts) AS first_failure_ts, max(ts) AS last_failure_ts,
       max(try_number) >= 2 AS exhausted
FROM fe WHERE run_id IS NOT NULL GROUP BY ALL
