SELECT 'bing' AS feed, account AS account_name, campaign AS campaign_name, adgroup AS adgroup_name,
    campaign_id, adgroup_id, ad_id, exported_at AS loaded_at
FROM ${data_lines}
WHERE report = 'bing_ads' AND account IN (SELECT name FROM ad_accounts WHERE engine = 'bing')
    AND COLUMNS(['campaign', 'adgroup', 'campaign_id', 'adgroup_id', 'ad_id', 'cost']) IS NOT NULL
