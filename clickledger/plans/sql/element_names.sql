SELECT * FROM (
    SELECT 'adgroup' AS kind, feed, campaign_id, adgroup_id, NULL::BIGINT AS ad_id, account_name, campaign_name, adgroup_name
    FROM ad_elements WHERE feed IN ('google', 'bing') AND campaign_id IS NOT NULL AND adgroup_id IS NOT NULL
    UNION ALL
    SELECT 'ad', feed, NULL, NULL, ad_id, account_name, campaign_name, adgroup_name
    FROM ad_elements WHERE feed IN ('google', 'bing') AND ad_id IS NOT NULL
    UNION ALL
    SELECT 'app', feed, campaign_id, NULL, NULL, account_name, campaign_name, NULL
    FROM ad_elements WHERE feed = 'app' AND campaign_id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY kind, feed, campaign_id, adgroup_id, ad_id
    ORDER BY account_name NULLS LAST, campaign_name NULLS LAST, adgroup_name NULLS LAST
) = 1
