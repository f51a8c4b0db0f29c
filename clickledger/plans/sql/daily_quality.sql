SELECT day, if(contains(lower(device), 'mobile'), 'Mobile', 'Computers') AS device, engine, account, campaign, adgroup,
    sum(impressions)::BIGINT AS impressions_qs, sum(wqs)::BIGINT AS wqs
FROM ${load_quality_facts}
GROUP BY ALL
