SELECT c.*, n.run_id AS next_run_id, n.ts AS next_failure_ts, k.error_type AS next_error_type,
       coalesce(k.error_type = c.error_type, false) AS recurred
FROM (SELECT f.change_id, f.dag_id, f.task_id, f.run_id, min(f.error_type) AS error_type,
             max(fe.ts) AS repaired_failure_ts
      FROM change_files f
      LEFT JOIN fe ON fe.dag_id = f.dag_id AND fe.task_id = f.task_id AND fe.run_id = f.run_id
      GROUP BY ALL) c
LEFT JOIN fe n ON n.event_id = (SELECT arg_min(x.event_id, (x.ts, x.event_id)) FROM fe x
                                WHERE x.dag_id = c.dag_id AND x.task_id = c.task_id
                                  AND x.run_id <> c.run_id AND x.ts > c.repaired_failure_ts)
LEFT JOIN classified k ON k.dag_id = n.dag_id AND k.task_id = n.task_id AND k.run_id = n.run_id
                      AND k.try_number = n.try_number
