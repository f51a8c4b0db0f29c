SELECT day, if(contains(lower(device), 'mobile'), 'Mobile', 'Computers') AS device, engine, account, campaign, adgroup,
    sum(impressions)::BIGINT AS top_page_impressions, sum(clicks)::BIGINT AS top_page_clicks, sum(cost) AS top_page_cost,
    sum(conversions) AS top_page_conversions, sum(position) AS top_page_wpos
FROM ${load_slot_facts}
WHERE slot = 'Top'
GROUP BY ALL
