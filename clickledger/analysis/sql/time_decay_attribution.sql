WITH weighted AS (
    SELECT DISTINCT user_id, touched_at, engine, campaign_id, pow(2, (epoch_us(touched_at) - epoch_us(paid_at)) / 604800e6) AS weight
    FROM ${journey_touches}
    WHERE medium = 'cpc' AND paid_at IS NOT NULL
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY user_id) AS decayed,
        (touched_at = max(touched_at) OVER (PARTITION BY user_id))::DOUBLE / count(*) OVER (PARTITION BY user_id, touched_at) AS closing
    FROM weighted
)
SELECT engine, campaign_id, sum(decayed) AS decay_users, sum(closing) AS last_touch_users, count(DISTINCT user_id) AS touched_users
FROM shares
GROUP BY ALL
