-- Paid touches with their engine, the text chosen for each id, and the ids.
WITH paid AS (
    SELECT *, coalesce(contains(lower(source), 'uac'), false) AS is_app,
        regexp_extract(campaign, '([0-9]*)___', 1) AS digits_before,
        regexp_extract(campaign, '___([0-9]*)', 1) AS digits_after
    FROM touches
    WHERE medium = 'cpc'
), chosen AS (
    SELECT * EXCLUDE (digits_before, digits_after), if(contains(lower(campaign), 'quora'), [], [
        if(is_app, campaign, if(digits_before || digits_after <> '', digits_before, NULL)),
        if(digits_before || digits_after <> '', digits_after, NULL)
    ]) AS texts
    FROM paid
), numbered AS (
    SELECT *, list_transform(texts, lambda t: if(regexp_full_match(t, '[0-9]+'), TRY_CAST(t AS BIGINT), NULL)) AS ids
    FROM chosen
)
SELECT * EXCLUDE (texts, ids),
    coalesce(
        list_filter(['google', 'bing', 'quora'], lambda w: contains(lower(source), w))[1], if(is_app, 'google', source)
    ) AS engine,
    texts[1] AS campaign_text, texts[2] AS adgroup_text, ids[1] AS campaign_id, ids[2] AS adgroup_id
FROM numbered
