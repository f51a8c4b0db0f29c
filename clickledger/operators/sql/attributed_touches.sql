-- Touch attribution of every payment before the run date, and the report keys.
WITH names AS ${element_names}
SELECT DISTINCT t.user_id, m.transfer_date AS first_successful_payment_transferred, t.engine, t.campaign_id, t.adgroup_id,
    if(t.is_app, app.account_name, grp.account_name) AS account_name,
    if(t.is_app, app.campaign_name, grp.campaign_name) AS campaign_name,
    if(t.is_app, NULL, grp.adgroup_name) AS adgroup_name,
    v.creation_platform, m.profile_country, l.ltr_12m, l.costs_12m, l.ltv_12m,
    t.first_paid_touch, t.even_weights, t.first_team_touch,
    (m.profile_type IS NOT DISTINCT FROM 'business')::INTEGER AS business, t.content,
    m.transfer_date::DATE AS day,
    if(regexp_matches(lower(v.creation_platform), 'app|mobile'), 'Mobile', 'Computers') AS device
FROM ${tracked_touches} t
JOIN user_meta m USING (user_id)
JOIN first_visits v ON v.id_user = t.user_id
LEFT JOIN user_ltv l ON l.id_user = t.user_id AND l.model = 'standard'
LEFT JOIN names app ON app.kind = 'app' AND app.campaign_id = if(t.engine = 'quora', NULL, t.campaign_id)
LEFT JOIN names grp
    ON grp.kind = 'adgroup' AND grp.feed = t.engine AND grp.campaign_id = t.campaign_id AND grp.adgroup_id = t.adgroup_id
WHERE t.first_paid_touch IS NOT NULL AND m.transfer_date < TIMESTAMP '2018-03-31'
