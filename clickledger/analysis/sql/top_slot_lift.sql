WITH sums AS (
    SELECT engine, campaign_id, if(contains(lower(device), 'mobile'), 'Mobile', 'Computers') AS device,
        ifnull(sum(COLUMNS('^(impressions|clicks|cost|position)$')) FILTER (slot = 'Top'), 0)::DOUBLE AS 't_\1',
        ifnull(sum(COLUMNS('^(impressions|clicks|cost|position)$')) FILTER (slot <> 'Top'), 0)::DOUBLE AS 'o_\1'
    FROM ${load_slot_facts}
    WHERE campaign_id IS NOT NULL
    GROUP BY ALL
)
SELECT engine, campaign_id, device, t_impressions::BIGINT AS top_impressions, o_impressions::BIGINT AS other_impressions,
    t_impressions / nullif(t_impressions + o_impressions, 0) AS top_share,
    t_clicks / nullif(t_impressions, 0) AS top_ctr, o_clicks / nullif(o_impressions, 0) AS other_ctr,
    t_cost / nullif(t_clicks, 0) AS top_cpc, o_cost / nullif(o_clicks, 0) AS other_cpc,
    t_position / nullif(t_impressions, 0) AS top_position, o_position / nullif(o_impressions, 0) AS other_position,
    top_ctr / nullif(other_ctr, 0) AS ctr_lift
FROM sums
