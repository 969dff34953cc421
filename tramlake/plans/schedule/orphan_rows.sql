SELECT 'trips.route_id' AS relation, route_id AS missing_key, trip_id, NULL::INT AS stop_sequence
FROM trips c
WHERE route_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM routes p WHERE p.route_id = c.route_id)
UNION ALL
SELECT 'stop_times.trip_id', trip_id, trip_id, stop_sequence
FROM stop_times c
WHERE trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM trips p WHERE p.trip_id = c.trip_id)
UNION ALL
SELECT 'stop_times.stop_id', stop_id, trip_id, stop_sequence
FROM stop_times c
WHERE stop_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stops p WHERE p.stop_id = c.stop_id)
