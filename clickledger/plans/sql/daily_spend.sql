SELECT day, if(contains(lower(device), 'mobile'), 'Mobile', 'Computers') AS device, engine, account, campaign, adgroup,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(cost_gbp) AS cost, sum(conversions) AS conversions,
    sum(avg_pos * impressions) AS wpos, sum(impression_share * impressions) AS wis
FROM ${load_adgroup_facts}
GROUP BY ALL
