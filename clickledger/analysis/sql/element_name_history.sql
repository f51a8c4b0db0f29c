WITH loads AS (
    SELECT feed, campaign_id, adgroup_id, loaded_at, min([account_name, campaign_name, adgroup_name]) AS names
    FROM ad_elements
    WHERE feed IN ('google', 'bing') AND COLUMNS(* EXCLUDE (ad_id)) IS NOT NULL
    GROUP BY ALL
), changes AS (
    FROM loads QUALIFY names IS DISTINCT FROM lag(names) OVER (PARTITION BY feed, campaign_id, adgroup_id ORDER BY loaded_at)
)
SELECT feed, campaign_id, adgroup_id, (row_number() OVER history)::INTEGER AS version,
    names[1] AS account_name, names[2] AS campaign_name, names[3] AS adgroup_name,
    loaded_at AS valid_from, lead(loaded_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY feed, campaign_id, adgroup_id ORDER BY loaded_at)
