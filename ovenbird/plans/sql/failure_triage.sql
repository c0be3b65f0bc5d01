-- failure_triage
SELECT a.event_id, a.attempt_key, a.dag_id, a.task_id, a.run_id, a.try_number,
       c.dag_id IS NOT NULL AS has_log,
       CAST(coalesce(c.tail_lines, 0) AS INTEGER) AS tail_lines,
       coalesce(c.error_type, 'unknown') AS error_type,
       c.affected_model, c.affected_column,
       coalesce(c.fixable, false) AS fixable
FROM fpd_all a
LEFT JOIN classified c ON a.dag_id = c.dag_id AND a.run_id = c.run_id AND a.task_id = c.task_id
                      AND a.try_number = c.try_number
WHERE a.admitted
