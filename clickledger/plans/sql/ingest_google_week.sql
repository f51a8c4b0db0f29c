SELECT * FROM (${google_adgroup_rows} UNION ALL ${app_campaign_rows})
WHERE loaded_at::DATE - day BETWEEN 1 AND 7
