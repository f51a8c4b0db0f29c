WITH history AS (
    SELECT * RENAME (feed AS engine), if(version = 1, TIMESTAMP '0001-01-01', valid_from) AS paid_at FROM ${element_name_history}
), payers AS (
    SELECT id_user, first_successful_payment_transferred AS paid_at, engine, campaign_id, adgroup_id
    FROM ${tracked_visits}
    WHERE paid_at IS NOT NULL AND engine IN ('google', 'bing') AND campaign_id > 0 AND adgroup_id IS NOT NULL
)
SELECT p.*, version, account_name, campaign_name, adgroup_name, ifnull(p.paid_at < valid_from, false) AS backdated
FROM payers p ASOF LEFT JOIN history USING (engine, campaign_id, adgroup_id, paid_at)
