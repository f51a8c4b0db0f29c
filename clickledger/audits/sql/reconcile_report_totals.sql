WITH lines AS (
    SELECT *,
        max(line_no) FILTER (fields[1] IN ('Day', 'Month')) OVER (PARTITION BY file_id ORDER BY line_no) AS header_line_no,
        fields[1] = 'Total' AND len(fields) = len(names) AS is_total
    FROM ${split_lines}
    WHERE report IN ('google_adgroup', 'google_campaign', 'google_slot', 'google_geo')
), blocks AS (
    SELECT file_id, header_line_no, arg_min(l.report, line_no) AS report, count(d.report) AS data_lines,
        ifnull(sum(d.clicks), 0)::BIGINT AS clicks, ifnull(sum(d.cost_micros), 0)::BIGINT AS cost_micros,
        first([wholes[list_position(names, 'clicks')], wholes[list_position(names, 'cost_micros')]] ORDER BY line_no)
            FILTER (is_total) AS stated
    FROM lines l LEFT JOIN ${data_lines} d USING (file_id, line_no)
    WHERE header_line_no IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (stated), stated[1] AS stated_clicks, stated[2] AS stated_cost_micros,
    if(stated IS NULL, 'no_total', if(stated[1] = clicks AND stated[2] = cost_micros, 'match', 'mismatch')) AS status
FROM blocks
