SELECT day, account, campaign, adgroup, campaign_id, adgroup_id, device, currency, 'google' AS engine,
    if(contains(slot, 'Top'), 'Top', 'Other') AS slot,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(conversions)::DECIMAL(18, 6) AS conversions, sum(cost)::DECIMAL(18, 6) AS cost,
    sum(avg_pos * impressions)::DECIMAL(18, 6) AS position, exported_at AS loaded_at
FROM ${google_lines}
WHERE report = 'google_slot' AND days_before_export BETWEEN 1 AND 7 AND impressions > 0
    AND COLUMNS(['campaign', 'adgroup', 'campaign_id', 'adgroup_id', 'device', 'currency']) IS NOT NULL
GROUP BY ALL
