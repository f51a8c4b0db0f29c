WITH first_seen AS (
    SELECT DISTINCT ON (user_id, engine, campaign_id) engine, campaign_id, content, paid_at
    FROM ${journey_touches}
    WHERE COLUMNS(['engine', 'campaign_id', 'content']) IS NOT NULL
    ORDER BY touched_at, content
), variants AS (
    SELECT engine, campaign_id, content, count(*) AS n_users, count(paid_at) AS n_payers FROM first_seen GROUP BY ALL
), compared AS (
    SELECT v.*, v.n_payers / v.n_users AS pay_rate, sum(o.n_payers) / sum(o.n_users) AS others_pay_rate,
        (v.n_payers + sum(o.n_payers)) / (v.n_users + sum(o.n_users)) AS pooled, 1 / v.n_users + 1 / sum(o.n_users) AS noise
    FROM variants v JOIN variants o ON o.engine = v.engine AND o.campaign_id = v.campaign_id AND o.content <> v.content
    GROUP BY v.engine, v.campaign_id, v.content, v.n_users, v.n_payers
)
SELECT * EXCLUDE (pooled, noise), (pay_rate - others_pay_rate) / nullif(sqrt(pooled * (1 - pooled) * noise), 0) AS z_score
FROM compared
