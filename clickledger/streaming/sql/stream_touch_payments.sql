SELECT user_id, transfer_date, touched_at, engine, campaign_id, adgroup_id,
    (epoch_us(transfer_date) - epoch_us(touched_at)) // 1000000 AS lag_seconds
FROM ${tracked_touches} JOIN user_meta USING (user_id)
WHERE transfer_date BETWEEN touched_at AND touched_at + INTERVAL 240 HOUR
