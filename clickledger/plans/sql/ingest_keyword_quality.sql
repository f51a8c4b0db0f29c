SELECT day, account, campaign, adgroup, campaign_id, adgroup_id, device, 'google' AS engine,
    sum(impressions)::BIGINT AS impressions, sum(impressions * quality_score)::BIGINT AS wqs, exported_at AS loaded_at
FROM ${google_lines}
WHERE report = 'google_keyword' AND days_before_export BETWEEN 1 AND 7 AND impressions > 0
    AND COLUMNS(['campaign', 'adgroup', 'campaign_id', 'adgroup_id', 'device', 'quality_score']) IS NOT NULL
GROUP BY ALL
