WITH exported AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(lat) THEN lat END AS lat,
        CASE WHEN isfinite(lon) THEN lon END AS lon,
        CASE WHEN isfinite(bearing) THEN bearing END AS bearing,
        CASE WHEN isfinite(speed_mph) THEN speed_mph END AS speed_mph)
    FROM vehicles
)
SELECT *, 15 AS key_count,
       (route_id IS NULL)::INT + (lat IS NULL)::INT + (lon IS NULL)::INT + (bearing IS NULL)::INT
       + (speed_mph IS NULL)::INT + (active IS NULL)::INT + (trip_id IS NULL)::INT
       + (direction_id IS NULL)::INT + (current_stop_sequence IS NULL)::INT
       + (current_status IS NULL)::INT + (stop_id IS NULL)::INT + (occupancy IS NULL)::INT
           AS null_count
FROM exported
