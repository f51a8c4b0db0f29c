WITH regions AS (
    SELECT region, unnest(countries) AS cntry_first_address
    FROM (VALUES
        ('AU', ['AUS']), ('UK', ['GBR']), ('BR', ['BRA']), ('US', ['USA', 'CAN']), ('All', ['JPN', 'HKG', 'NZL', 'SGP'])
    ) AS served(region, countries)
), installs AS (
    SELECT id_user, cntry_first_address, creation_platform,
        if(cntry_first_address IS NULL, NULL, coalesce(region, 'EU')) || ' | Consumer | ' AS opening,
        if(region IN ('UK', 'US'), 's', '') AS plural,
        ' | ' || if(region = 'BR', 'Portuguese', 'English') AS ending
    FROM ${tracked_visits} LEFT JOIN regions USING (cntry_first_address)
    WHERE campaign_id = 0
)
SELECT id_user, cntry_first_address, creation_platform,
    opening || 'Universal App Campaign' || plural || ending AS account_name,
    opening || MAP {'iOS App': 'iOS', 'Android App': 'Android'}[creation_platform] || ' Universal App Campaign' || ending AS campaign_name,
    '' AS adgroup_name
FROM installs
