WITH snapshot AS (
    SELECT * FROM vehicles WHERE timestamp = (SELECT max(timestamp) FROM vehicles)
)
SELECT stop_id, name, lat, lon,
       (SELECT count(DISTINCT vehicle_id) FROM snapshot v
        WHERE CAST(v.stop_id AS VARCHAR) = stops.stop_id) AS vehicles_approaching
FROM stops
