q_t AS (
    SELECT race_id, driver_id, received_at,
           CASE WHEN trim(grid) = '' OR lower(trim(grid)) IN ('null', 'nan', '\\n') THEN NULL ELSE trim(grid) END AS grid,
           CASE WHEN trim(position) = '' OR lower(trim(position)) IN ('null', 'nan', '\\n') THEN NULL ELSE trim(position) END AS position,
           CASE WHEN trim(position_order) = '' OR lower(trim(position_order)) IN ('null', 'nan', '\\n') THEN NULL ELSE trim(position_order) END AS position_order,
           CASE WHEN trim(points) = '' OR lower(trim(points)) IN ('null', 'nan', '\\n') THEN NULL ELSE trim(points) END AS points,
           CASE WHEN trim(laps) = '' OR lower(trim(laps)) IN ('null', 'nan', '\\n') THEN NULL ELSE trim(laps) END AS laps,
           CASE WHEN trim(status) = '' OR lower(trim(status)) IN ('null', 'nan', '\\n') THEN NULL ELSE trim(status) END AS status
    FROM results
)
SELECT race_id, driver_id,
       TRY_CAST(round(CASE WHEN regexp_full_match(replace(grid, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN TRY_CAST(replace(grid, ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS grid,
       position,
       TRY_CAST(round(CASE WHEN regexp_full_match(replace(position_order, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN TRY_CAST(replace(position_order, ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS position_order,
       CASE WHEN regexp_full_match(replace(points, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(replace(points, ',', '.') AS DECIMAL(38,10)) END AS points,
       TRY_CAST(round(CASE WHEN regexp_full_match(replace(laps, ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?')
                           THEN TRY_CAST(replace(laps, ',', '.') AS DECIMAL(38,10)) END, 0) AS INTEGER) AS laps,
       status, received_at
FROM q_t
