WITH missing AS (
    SELECT engine, account, unnest(generate_series(min(day), DATE '2018-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM adgroup_stage WHERE account IS NOT NULL GROUP BY engine, account
    EXCEPT
    SELECT engine, account, day FROM adgroup_stage
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY engine, account ORDER BY day))::INTEGER AS run FROM missing
)
SELECT engine, account, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS n_days
FROM runs
GROUP BY engine, account, run
