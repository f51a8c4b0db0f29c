-- The main report over the staging tables and the lookup, each extended by the cleaned exports.
WITH all_spend AS (
    FROM adgroup_stage
    UNION ALL BY NAME FROM ${ingest_google_week}
    UNION ALL BY NAME FROM ${ingest_app_campaigns}
    UNION ALL BY NAME FROM ${ingest_bing_adgroups}
), all_slots AS (
    FROM slot_stage UNION ALL BY NAME FROM ${ingest_slots}
), all_quality AS (
    FROM quality_stage UNION ALL BY NAME FROM ${ingest_keyword_quality}
), all_elements AS (
    FROM ad_elements
    UNION ALL BY NAME FROM ${ingest_google_elements}
    UNION ALL BY NAME FROM ${ingest_bing_elements}
    UNION ALL BY NAME FROM ${ingest_app_elements}
)
SELECT * FROM (
    WITH adgroup_stage AS (FROM all_spend), slot_stage AS (FROM all_slots),
        quality_stage AS (FROM all_quality), ad_elements AS (FROM all_elements)
    SELECT * FROM ${summary_v2}
)
