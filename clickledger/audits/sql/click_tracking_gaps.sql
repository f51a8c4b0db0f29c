WITH arrived AS (
    SELECT engine, campaign_id, touched_at::DATE AS day, count(*) AS n FROM ${tracked_touches} GROUP BY ALL
)
SELECT engine, campaign_id, day, ifnull(b.clicks, 0)::BIGINT AS clicks, ifnull(n, 0) AS touches,
    ifnull(n, 0) / nullif(b.clicks, 0) AS tracked_share
FROM ${campaign_days} b FULL JOIN arrived USING (engine, campaign_id, day)
WHERE engine IN ('google', 'bing') AND campaign_id IS NOT NULL AND day < DATE '2018-03-31'
