-- task_output_tail
SELECT dag_id, run_id, task_id, try_number,
       string_agg(message, chr(10) ORDER BY line_no) AS tail_text,
       CAST(count(*) AS INTEGER) AS line_count
FROM log_ranked WHERE r <= 200 GROUP BY dag_id, run_id, task_id, try_number
