WITH cells AS (
    SELECT {'engine': engine, 'account': account, 'day': day} AS slice,
        {'campaign_id': campaign_id, 'adgroup_id': adgroup_id, 'device': device} AS cell, loaded_at,
        ifnull(sum(COLUMNS(['clicks', 'conversions', 'cost'])), 0)
    FROM adgroup_stage
    GROUP BY ALL
), reloads AS (
    SELECT *, lag(loaded_at) OVER (PARTITION BY slice ORDER BY loaded_at) AS previous_loaded_at
    FROM (SELECT DISTINCT slice, loaded_at FROM cells)
    QUALIFY previous_loaded_at IS NOT NULL
), compared AS (
    SELECT DISTINCT r.*, c.cell
    FROM reloads r JOIN cells c ON c.slice IS NOT DISTINCT FROM r.slice AND c.loaded_at IN (r.loaded_at, r.previous_loaded_at)
)
SELECT k.slice.engine, k.slice.account, k.slice.day, k.cell.campaign_id, k.cell.adgroup_id, k.cell.device,
    k.loaded_at, k.previous_loaded_at,
    if(was.loaded_at IS NULL, 'added', if(now.loaded_at IS NULL, 'removed', 'changed')) AS change_type,
    (ifnull(now.clicks, 0) - ifnull(was.clicks, 0))::BIGINT AS clicks_delta,
    ifnull(now.conversions, 0) - ifnull(was.conversions, 0) AS conversions_delta,
    ifnull(now.cost, 0) - ifnull(was.cost, 0) AS cost_delta
FROM compared k
LEFT JOIN cells now ON now.slice IS NOT DISTINCT FROM k.slice AND now.cell IS NOT DISTINCT FROM k.cell AND now.loaded_at = k.loaded_at
LEFT JOIN cells was ON was.slice IS NOT DISTINCT FROM k.slice AND was.cell IS NOT DISTINCT FROM k.cell AND was.loaded_at = k.previous_loaded_at
WHERE (now.clicks, now.conversions, now.cost) IS DISTINCT FROM (was.clicks, was.conversions, was.cost)
