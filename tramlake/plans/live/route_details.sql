WITH snapshot AS (
    SELECT * FROM vehicles WHERE timestamp = (SELECT max(timestamp) FROM vehicles)
),
terms AS (
    SELECT route_id AS term FROM routes
    UNION
    SELECT route_short_name FROM routes WHERE route_short_name IS NOT NULL
),
resolved AS (
    SELECT * FROM terms JOIN routes ON term IN (route_id, route_short_name)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY route_id = term DESC, route_id) = 1
)
SELECT term, route_id, route_short_name, route_long_name, route_desc, route_type, route_color,
       route_text_color,
       (SELECT count(DISTINCT vehicle_id) FROM snapshot s WHERE s.route_id = resolved.route_id)
           AS active_vehicles,
       CASE route_type
           WHEN 0 THEN 'Tram/Light Rail' WHEN 1 THEN 'Subway/Metro' WHEN 2 THEN 'Rail'
           WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Cable Car' WHEN 6 THEN 'Gondola'
           WHEN 7 THEN 'Funicular' ELSE 'Unknown'
       END AS route_type_name
FROM resolved
