WITH wanted AS (
    SELECT route_id FROM routes
    WHERE list_has_any([route_id, route_short_name], ['40', '7', '', 'SF:12', '2R', 'none'])
)
SELECT stop_id, name, lat, lon,
       row_number() OVER (ORDER BY name NULLS LAST, stop_id) AS list_position
FROM stops
WHERE stop_id IN (
    SELECT stop_id FROM wanted JOIN trips USING (route_id) JOIN stop_times USING (trip_id)
)
