WITH own_stops AS (
    SELECT * FROM stops
    WHERE stop_id IN (SELECT CAST(stop_id AS VARCHAR) FROM vehicles)
       OR (SELECT count(stop_id) FROM vehicles) = 0
),
own_trips AS (
    SELECT * FROM trips WHERE starts_with(trip_id, 'SF')
),
own_calls AS (
    SELECT * FROM stop_times WHERE starts_with(trip_id, 'SF')
),
checked (table_name, row_count, faulty_keys, broken_links) AS (
    SELECT 'routes', count(*), 0, 0 FROM routes
    UNION ALL
    SELECT 'stops', count(*), 0, 0 FROM own_stops
    UNION ALL
    SELECT 'trips', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM own_trips GROUP BY trip_id HAVING count(*) > 1)),
           count(route_id) FILTER (WHERE route_id NOT IN (SELECT route_id FROM routes))
    FROM own_trips
    UNION ALL
    SELECT 'stop_times', count(*),
           (SELECT count(*) FROM (SELECT 1 FROM own_calls GROUP BY trip_id, stop_sequence
                                  HAVING count(*) > 1 OR stop_sequence IS NULL)),
           count(trip_id) FILTER (WHERE trip_id NOT IN (SELECT trip_id FROM own_trips))
           + count(stop_id) FILTER (WHERE stop_id NOT IN (SELECT stop_id FROM own_stops))
    FROM own_calls
    UNION ALL
    SELECT 'shapes', count(DISTINCT shape_id), 0, 0
    FROM shape_points
    WHERE starts_with(shape_id, 'SF')
)
SELECT *, faulty_keys = 0 AS publishable FROM checked
