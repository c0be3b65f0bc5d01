-- log_tail
SELECT dag_id, run_id, task_id, try_number,
       string_agg(message, chr(10) ORDER BY line_no) AS tail_text,
       CAST(count(*) AS INTEGER) AS line_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       any_value(total_lines) AS total_lines
FROM tail300 GROUP BY dag_id, run_id, task_id, try_number
