-- Each user's touches up to their first payment, with their channel.
SELECT t.*, p.paid_at,
    if(t.medium IN ('cpc', 'organic', 'direct', 'referral', 'email', 'social', 'display'), t.medium, 'other') AS channel
FROM (
    SELECT user_id, touched_at, medium, content, engine, campaign_id FROM ${tracked_touches}
    UNION ALL
    SELECT user_id, touched_at, medium, content, NULL, NULL FROM touches WHERE medium IS DISTINCT FROM 'cpc'
) t
LEFT JOIN (SELECT user_id, min(transfer_date) AS paid_at FROM user_meta GROUP BY ALL) p USING (user_id)
WHERE t.user_id IS NOT NULL AND t.touched_at <= ifnull(p.paid_at, t.touched_at)
