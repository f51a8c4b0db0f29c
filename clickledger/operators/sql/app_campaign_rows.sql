-- App campaigns' lines with impressions, of any day, in the ad-group layout.
SELECT day, account, campaign, '' AS adgroup, campaign_id, 0::BIGINT AS adgroup_id, device, impressions,
    clicks, avg_pos, conversions, cost, currency, 'google' AS engine, exported_at AS loaded_at
FROM ${data_lines}
WHERE report = 'google_campaign' AND impressions > 0
    AND contains(lower(account), 'universal app campaign')
    AND account IN (SELECT name FROM ad_accounts WHERE engine = 'google')
