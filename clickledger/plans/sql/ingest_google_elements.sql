SELECT 'google' AS feed, account AS account_name, campaign AS campaign_name, adgroup AS adgroup_name,
    campaign_id, adgroup_id, ad_id, exported_at AS loaded_at
FROM ${google_lines}
WHERE report = 'google_ads' AND status IS DISTINCT FROM 'REMOVED'
