-- Paid-search signups with their engine, the text chosen for each id, and the ids.
WITH signups AS (
    SELECT *, lower(coalesce(attr_category_level_3, '')) AS category,
        string_split(category, '___') AS halves,
        list_transform(
            ['campaignid=', 'adgroupid=', 'creative='],
            lambda p: nullif(string_split(string_split(url_first_visit, p)[2], '&')[1], '')
        ) AS parameters
    FROM first_visits
    WHERE attr_category_level_2 = 'Paid Search'
), chosen AS (
    SELECT *, CASE
        WHEN contains(category, 'quora') THEN []
        WHEN len(halves) > 1 THEN [regexp_extract(halves[1], '[0-9]*$'), regexp_extract(halves[2], '^[0-9]*'), parameters[3]]
        ELSE list_transform(
            parameters[1:2], lambda p: coalesce(string_split(p, '#')[1], if(starts_with(category, 'mobile app'), '0', NULL))
        ) || [parameters[3]]
    END AS texts
    FROM signups
), numbered AS (
    SELECT *, list_transform(texts, lambda t: if(regexp_full_match(t, '[0-9]+'), TRY_CAST(t AS BIGINT), NULL)) AS ids
    FROM chosen
)
SELECT * EXCLUDE (category, halves, parameters, texts, ids),
    coalesce(
        replace(list_filter(['google', 'bing', 'mobile app', 'quora'], lambda w: contains(category, w))[1], 'mobile app', 'google'),
        list_filter(['google', 'bing'], lambda w: lower(url_first_visit) LIKE '%utm_source=' || w || '%')[1]
    ) AS engine,
    texts[1] AS campaign_text, texts[2] AS adgroup_text,
    ids[1] AS campaign_id, ids[2] AS adgroup_id, ids[3] AS creative_id
FROM numbered
