SELECT attempt_key, dag_id, task_id, event_id, delivery_id, arrived_at AS claimed_at, arrived_at + INTERVAL 48 HOUR AS expires_at
FROM (SELECT d.delivery_id, d.event_id, fe.dag_id, fe.task_id, d.arrived_at,
             fe.dag_id || '#' || fe.task_id || '#' || strftime(timezone('UTC', d.arrived_at), '%Y-%m-%d') AS attempt_key
      FROM event_deliveries d JOIN fe ON fe.event_id = d.event_id)
QUALIFY row_number() OVER (PARTITION BY attempt_key ORDER BY arrived_at, delivery_id) = 1
