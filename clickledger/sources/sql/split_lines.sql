-- Every report line with its fields, each also read as a whole number and as a decimal.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
    FROM report_lines
), numeric_text AS (
    SELECT *, list_transform(fields, lambda f: if(regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?'), f, NULL)) AS numbers
    FROM split
)
SELECT n.* EXCLUDE (numbers), l.names,
    list_transform(numbers, lambda f: TRY_CAST(string_split(f, '.')[1] AS BIGINT)) AS wholes,
    list_transform(numbers, lambda f: TRY_CAST(f AS DECIMAL(18, 6))) AS decimals,
    if(regexp_full_match(fields[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(fields[1] AS DATE), NULL) AS leading_date
FROM numeric_text n LEFT JOIN ${report_layouts} l USING (report)
