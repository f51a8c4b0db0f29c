-- Impressions per account, search term and ad group, from each day's latest keyword export.
WITH latest AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(keyword), '[+"\[\]]', '', 'g'), ' +', ' ', 'g'), ' ') AS term
    FROM ${google_lines}
    WHERE report = 'google_keyword'
    QUALIFY rank() OVER (PARTITION BY account, day ORDER BY exported_at DESC) = 1
)
SELECT account, term, campaign_id, adgroup_id, sum(impressions) AS shown
FROM latest
WHERE impressions > 0 AND campaign_id IS NOT NULL AND adgroup_id IS NOT NULL AND term <> ''
GROUP BY ALL
