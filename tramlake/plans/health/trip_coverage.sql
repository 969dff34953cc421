WITH seen AS (
    SELECT 'SF:' || trip_id AS seen_trip, timestamp
    FROM (SELECT * FROM vehicles UNION ALL SELECT * FROM vehicle_archive)
    WHERE trip_id <> '' AND timestamp >= TIMESTAMP '1970-01-01'
)
SELECT route_id,
       count(DISTINCT trip_id) AS scheduled_trips,
       count(DISTINCT seen_trip) AS observed_trips,
       observed_trips / scheduled_trips AS coverage,
       max(timestamp) AS last_seen
FROM trips
LEFT JOIN seen ON seen_trip = trip_id
WHERE starts_with(trip_id, 'SF:')
GROUP BY route_id
