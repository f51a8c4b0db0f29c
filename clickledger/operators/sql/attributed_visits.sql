-- First-visit attribution of every paid-search signup with a payment, and the report keys.
WITH names AS ${element_names}
SELECT v.id_user AS user_id, v.date_user_created, v.first_successful_payment_transferred, v.url_first_visit,
    v.engine, v.creative_id, v.campaign_id, v.adgroup_id,
    coalesce(app.account_name, if(v.campaign_id IS NULL, ad.account_name, grp.account_name)) AS account_name,
    if(v.campaign_id = 0, app.campaign_name, if(v.campaign_id IS NULL, ad.campaign_name, grp.campaign_name)) AS campaign_name,
    coalesce(
        app.adgroup_name, if(if(v.engine = 'bing', v.adgroup_id, v.campaign_id) IS NULL, ad.adgroup_name, grp.adgroup_name)
    ) AS adgroup_name,
    v.creation_platform, v.cntry_first_address,
    v.first_successful_payment_transferred::DATE AS day,
    if(regexp_matches(lower(v.creation_platform), 'app|mobile'), 'Mobile', 'Computers') AS device
FROM ${tracked_visits} v
LEFT JOIN names grp
    ON grp.kind = 'adgroup' AND grp.feed = v.engine AND grp.campaign_id = v.campaign_id AND grp.adgroup_id = v.adgroup_id
LEFT JOIN names ad ON ad.kind = 'ad' AND ad.feed = v.engine AND ad.ad_id = v.creative_id
LEFT JOIN (SELECT DISTINCT * EXCLUDE (id_user), 0 AS campaign_id FROM ${name_app_installs}) app
    ON app.campaign_id = v.campaign_id
    AND app.cntry_first_address IS NOT DISTINCT FROM v.cntry_first_address
    AND app.creation_platform IS NOT DISTINCT FROM v.creation_platform
WHERE v.first_successful_payment_transferred IS NOT NULL
