WITH terms AS (
    SELECT route_id AS term FROM routes
    UNION
    SELECT route_short_name FROM routes WHERE route_short_name IS NOT NULL
),
served AS (
    SELECT DISTINCT term, stop_id
    FROM terms
    JOIN routes ON term IN (route_id, route_short_name)
    JOIN trips USING (route_id)
    JOIN stop_times USING (trip_id)
)
SELECT term, stop_id, name, lat, lon,
       row_number() OVER (PARTITION BY term ORDER BY name NULLS LAST, stop_id) AS list_position
FROM served
JOIN stops USING (stop_id)
