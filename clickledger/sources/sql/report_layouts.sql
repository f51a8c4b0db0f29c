-- The fields of each report, in file order.
SELECT report, string_split(names, ' ') AS names
FROM (VALUES
    ('google_adgroup', 'day account campaign adgroup campaign_id adgroup_id device impressions clicks avg_pos conversions cost_micros currency'),
    ('google_slot', 'day account campaign adgroup campaign_id adgroup_id device impressions clicks avg_pos conversions cost_micros currency slot'),
    ('google_campaign', 'day account campaign campaign_id device impressions clicks avg_pos conversions cost_micros currency'),
    ('google_keyword', 'day account campaign adgroup keyword campaign_id adgroup_id device impressions quality_score'),
    ('google_geo', 'month country_id account campaign adgroup campaign_id adgroup_id clicks conversions cost_micros currency'),
    ('google_ads', 'account campaign adgroup campaign_id adgroup_id ad_id status'),
    ('google_apps', 'account campaign campaign_id clicks'),
    ('bing_adgroup', 'day account campaign adgroup campaign_id adgroup_id device impressions clicks avg_pos conversions spend currency'),
    ('bing_ads', 'account campaign adgroup campaign_id adgroup_id ad_id spend')
) AS layouts(report, names)
