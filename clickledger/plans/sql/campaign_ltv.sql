SELECT * FROM ${campaign_spend} LEFT JOIN ${campaign_value} USING (engine, account, campaign, device)
