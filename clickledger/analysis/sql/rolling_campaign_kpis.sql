WITH daily AS ${campaign_days}, calendar AS (
    SELECT engine, campaign_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY engine, campaign_id
), sums AS (
    SELECT c.engine, c.campaign_id, c.day,
        ifnull(sum(d.cost_gbp) FILTER (d.day = c.day), 0) AS cost_gbp,
        ifnull(sum(d.cost_gbp) FILTER (d.day > c.day - 7), 0) AS cost_7d,
        ifnull(sum(d.clicks) FILTER (d.day > c.day - 7), 0)::BIGINT AS clicks_7d,
        ifnull(sum(d.conversions) FILTER (d.day > c.day - 7), 0) AS conversions_7d,
        sum(d.cost_gbp) FILTER (d.day <= c.day - 7) AS cost_before
    FROM calendar c
    LEFT JOIN daily d ON d.engine = c.engine AND d.campaign_id = c.campaign_id AND d.day BETWEEN c.day - 13 AND c.day
    GROUP BY ALL
)
SELECT * EXCLUDE (cost_before), cost_7d::DOUBLE / nullif(conversions_7d, 0) AS cost_per_conversion_7d,
    cost_7d::DOUBLE / nullif(cost_before, 0) AS week_ratio
FROM sums
