SELECT feed, ad_id, account_name, campaign_name, adgroup_name, campaign_id, adgroup_id,
    min(loaded_at) OVER ad AS first_seen, loaded_at AS last_seen
FROM ad_elements
WHERE feed IN ('google', 'bing') AND ad_id IS NOT NULL
WINDOW ad AS (PARTITION BY feed, ad_id)
QUALIFY row_number() OVER (ad ORDER BY loaded_at DESC, account_name, campaign_name, adgroup_name, campaign_id, adgroup_id) = 1
