SELECT file_id, line_no, report,
    CASE
        WHEN names IS NULL THEN 'unknown_report'
        WHEN len(names) <> len(fields) THEN 'field_count'
        WHEN names[1] <> 'account' AND leading_date IS NULL THEN 'bad_date'
        WHEN list_bool_or(list_transform(names, lambda name, i: fields[i] <> ' --' AND CASE
            WHEN name IN ('avg_pos', 'conversions', 'spend') THEN decimals[i] IS NULL
            WHEN regexp_matches(name, '_id$|impressions|clicks|quality_score|cost_micros') THEN wholes[i] IS NULL
        END)) THEN 'bad_number'
    END AS reason,
    len(fields)::INTEGER AS n_fields, line
FROM ${split_lines}
WHERE reason IS NOT NULL AND len(fields) > 1
    AND ifnull(fields[1], '') NOT IN ('Day', 'Month', 'TimePeriod', 'Account', 'AccountName', 'Total')
