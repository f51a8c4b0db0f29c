-- Google's ad-group lines with impressions, of any day.
SELECT day, account, campaign, adgroup, campaign_id, adgroup_id, device, impressions, clicks,
    avg_pos, conversions, cost, currency, 'google' AS engine, exported_at AS loaded_at
FROM ${google_lines}
WHERE report = 'google_adgroup' AND impressions > 0
