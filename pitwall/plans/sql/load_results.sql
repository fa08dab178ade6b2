SELECT race_id, driver_ref, constructor_ref, grid, position, position_order, points, laps, status, received_at
FROM c_results
