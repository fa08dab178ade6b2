SELECT DISTINCT trim(time_zone_id) AS time_zone,
       TRY_CAST(CASE WHEN regexp_full_match(replace(trim(gmt_offset), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(replace(trim(gmt_offset), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(6,2)) AS gmt_offset,
       TRY_CAST(CASE WHEN regexp_full_match(replace(trim(dst_offset), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(replace(trim(dst_offset), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(6,2)) AS dst_offset,
       TRY_CAST(CASE WHEN regexp_full_match(replace(trim(raw_offset), ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                     THEN TRY_CAST(replace(trim(raw_offset), ',', '.') AS DECIMAL(38,10)) END AS DECIMAL(6,2)) AS raw_offset
FROM time_zones WHERE trim(time_zone_id) <> ''
