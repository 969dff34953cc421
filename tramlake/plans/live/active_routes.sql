WITH snapshot AS (
    SELECT * FROM vehicles WHERE timestamp = (SELECT max(timestamp) FROM vehicles)
),
running AS (
    SELECT route_id, count(DISTINCT vehicle_id) AS active_vehicles FROM snapshot GROUP BY route_id
)
SELECT route_id, route_short_name, route_long_name, route_type, route_color, route_text_color,
       active_vehicles,
       CASE route_type
           WHEN 0 THEN 'Tram/Light Rail' WHEN 1 THEN 'Subway/Metro' WHEN 2 THEN 'Rail'
           WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Cable Car' WHEN 6 THEN 'Gondola'
           WHEN 7 THEN 'Funicular' ELSE 'Unknown'
       END AS route_type_name,
       row_number() OVER (ORDER BY route_short_name NULLS LAST, route_id) AS list_position
FROM routes
JOIN running USING (route_id)
