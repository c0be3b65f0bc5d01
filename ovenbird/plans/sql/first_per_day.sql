-- first_per_day
SELECT event_id, ts, dag_id, task_id, claim_day, attempt_key, admitted FROM fpd_all
