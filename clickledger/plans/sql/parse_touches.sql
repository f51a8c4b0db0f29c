SELECT user_id, touched_at, source, campaign, engine, campaign_id, adgroup_id FROM ${tracked_touches}
