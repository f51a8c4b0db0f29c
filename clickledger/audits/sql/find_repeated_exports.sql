WITH files AS (
    SELECT file_id, arg_min(report, line_no) AS report, arg_min(exported_at, line_no) AS exported_at,
        list(line ORDER BY line_no) AS content
    FROM report_lines
    GROUP BY file_id
)
SELECT file_id, report, exported_at,
    first(file_id) OVER (PARTITION BY report, content ORDER BY exported_at, file_id) AS original_file_id,
    len(content) AS n_lines
FROM files
QUALIFY original_file_id <> file_id
