-- claim_ledger_upsert
SELECT attempt_key, dag_id, task_id, claim_day, event_id, ts AS claimed_at,
       ts + INTERVAL 48 HOUR AS expires_at
FROM fpd_all WHERE admitted
