SELECT id_user, attr_category_level_3, url_first_visit, engine, creative_id, campaign_id, adgroup_id
FROM ${tracked_visits}
