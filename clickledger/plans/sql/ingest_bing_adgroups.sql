WITH lines AS (
    SELECT day, account, campaign, adgroup, campaign_id, adgroup_id, device, impressions, clicks,
        avg_pos, conversions, cost, currency, 'bing' AS engine, exported_at AS loaded_at
    FROM ${data_lines}
    WHERE report = 'bing_adgroup' AND days_before_export = 1 AND impressions > 0
        AND account IN (SELECT name FROM ad_accounts WHERE engine = 'bing')
)
SELECT * REPLACE (
    coalesce(
        MAP {'Computer': 'Computers', 'Tablet': 'Tablets with full browsers', 'Smartphone': 'Mobile devices with full browsers'}[device],
        'Other'
    ) AS device,
    trunc(conversions)::DECIMAL(18, 6) AS conversions
)
FROM lines
WHERE COLUMNS(*) IS NOT NULL
