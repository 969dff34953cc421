SELECT trip_id, route_id, shape_id, direction_id
FROM trips
WHERE starts_with(trip_id, 'SF')
