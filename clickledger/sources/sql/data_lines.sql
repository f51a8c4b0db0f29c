-- The data lines of all reports. Fields that a report lacks are null.
SELECT file_id, line_no, report, exported_at,
    leading_date AS day,
    exported_at::DATE - leading_date AS days_before_export,
    fields[list_position(names, 'account')] AS account,
    fields[list_position(names, 'campaign')] AS campaign,
    fields[list_position(names, 'adgroup')] AS adgroup,
    fields[list_position(names, 'keyword')] AS keyword,
    fields[list_position(names, 'device')] AS device,
    fields[list_position(names, 'currency')] AS currency,
    fields[list_position(names, 'slot')] AS slot,
    fields[list_position(names, 'status')] AS status,
    wholes[list_position(names, 'country_id')] AS country_id,
    wholes[list_position(names, 'campaign_id')] AS campaign_id,
    wholes[list_position(names, 'adgroup_id')] AS adgroup_id,
    wholes[list_position(names, 'ad_id')] AS ad_id,
    wholes[list_position(names, 'impressions')] AS impressions,
    wholes[list_position(names, 'clicks')] AS clicks,
    wholes[list_position(names, 'quality_score')] AS quality_score,
    wholes[list_position(names, 'cost_micros')] AS cost_micros,
    decimals[list_position(names, 'avg_pos')] AS avg_pos,
    decimals[list_position(names, 'conversions')] AS conversions,
    coalesce(decimals[list_position(names, 'spend')], TRY_CAST(cost_micros * 0.000001 AS DECIMAL(18, 6))) AS cost
FROM ${split_lines}
WHERE len(fields) = len(names) AND if(
    names[1] = 'account',
    NOT regexp_full_match(coalesce(fields[1], ''), 'Account|AccountName|Total|(AD|CAMPAIGN)_PERFORMANCE( .*)?'),
    leading_date IS NOT NULL
)
