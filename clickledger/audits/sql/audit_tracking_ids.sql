WITH texts AS (
    SELECT 'first_visits' AS origin, id_user AS user_id, campaign_text, adgroup_text FROM ${tracked_visits}
    UNION ALL
    SELECT 'touches', user_id, campaign_text, adgroup_text FROM ${tracked_touches}
), chosen AS (
    SELECT origin, user_id, unnest(['campaign_id', 'adgroup_id']) AS id_field, unnest([campaign_text, adgroup_text]) AS raw_text
    FROM texts
)
SELECT origin, id_field, raw_text, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM chosen
WHERE raw_text IS NOT NULL AND (NOT regexp_full_match(raw_text, '[0-9]+') OR TRY_CAST(raw_text AS BIGINT) IS NULL)
GROUP BY ALL
