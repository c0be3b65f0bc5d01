-- admission_daily_summary
SELECT claim_day, count(*) AS failure_events,
       count(*) FILTER (WHERE admitted) AS admitted,
       count(*) FILTER (WHERE NOT admitted) AS suppressed,
       count(DISTINCT (dag_id, task_id)) AS distinct_tasks
FROM fpd_all GROUP BY claim_day
