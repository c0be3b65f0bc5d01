-- model_failure_hotspots
SELECT affected_model, error_type, count(*) AS attempts,
       count(DISTINCT (dag_id, task_id, run_id)) AS runs, count(DISTINCT dag_id) AS dags,
       CAST(rank() OVER (PARTITION BY error_type ORDER BY count(*) DESC) AS INTEGER) AS rank_in_type
FROM classified WHERE affected_model IS NOT NULL GROUP BY affected_model, error_type
