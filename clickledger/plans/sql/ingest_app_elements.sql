SELECT 'app' AS feed, account AS account_name, campaign AS campaign_name, campaign_id, exported_at AS loaded_at
FROM ${google_lines}
WHERE report = 'google_apps' AND clicks > 0 AND contains(lower(account), 'app campaign')
