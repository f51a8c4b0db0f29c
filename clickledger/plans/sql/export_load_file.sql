WITH escaped AS (
    SELECT ifnull(
        replace(replace(replace(replace(
            COLUMNS(* EXCLUDE (loaded_at))::VARCHAR, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'),
        '\N'
    )
    FROM adgroup_stage
)
SELECT concat_ws(chr(9), *COLUMNS(*)) AS line FROM escaped
