SELECT day, account, campaign, adgroup, campaign_id, adgroup_id, device, impressions, clicks,
    avg_pos, conversions, cost_gbp, engine, impression_share
FROM ${current_stage}
