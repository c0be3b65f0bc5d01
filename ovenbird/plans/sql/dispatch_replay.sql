SELECT delivery_id, event_id, dag_id, task_id, arrived_at, attempt_key, n = 1 AS started,
       CASE WHEN n > 1 THEN 'circuit_breaker_already_claimed' END AS reason, delay_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY attempt_key ORDER BY arrived_at, delivery_id) AS n
      FROM (SELECT d.delivery_id, d.event_id, fe.dag_id, fe.task_id, d.arrived_at,
                   fe.dag_id || '#' || fe.task_id || '#' || strftime(timezone('UTC', d.arrived_at), '%Y-%m-%d') AS attempt_key,
                   CAST(floor((epoch_us(d.arrived_at) - epoch_us(fe.ts)) / 1000000) AS BIGINT) AS delay_seconds
            FROM event_deliveries d JOIN fe ON fe.event_id = d.event_id))
