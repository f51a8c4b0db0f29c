SELECT date_trunc('hour', touched_at) AS hour_start, engine, count(*) AS n_touches, count(*) - count(campaign_id) AS n_untracked
FROM (SELECT DISTINCT user_id, touched_at, source, campaign, content, engine, campaign_id FROM ${tracked_touches})
WHERE touched_at IS NOT NULL
GROUP BY ALL
