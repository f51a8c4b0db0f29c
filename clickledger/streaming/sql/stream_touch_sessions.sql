WITH marked AS (
    SELECT *, touched_at > lag(touched_at) OVER (PARTITION BY user_id ORDER BY touched_at) + INTERVAL 30 MINUTE AS after_pause
    FROM touches
    WHERE user_id IS NOT NULL AND touched_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY touched_at) AS session FROM marked
)
SELECT user_id, min(touched_at) AS session_start, max(touched_at) AS session_end, count(*) AS n_touches,
    count(*) FILTER (medium = 'cpc') AS n_paid
FROM numbered
GROUP BY user_id, session
