-- change_risk_summary
SELECT error_type, risk_level, count(*) AS changes,
       CAST(sum(files_changed) AS BIGINT) AS total_files,
       CAST(sum(lines_changed) AS BIGINT) AS total_lines,
       CAST(sum(lines_changed) AS DOUBLE) / count(*) AS avg_lines
FROM risk GROUP BY ALL
