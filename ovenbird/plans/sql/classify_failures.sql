-- classify_failures
SELECT dag_id, run_id, task_id, try_number, error_type, affected_model, affected_column, fixable
FROM classified
