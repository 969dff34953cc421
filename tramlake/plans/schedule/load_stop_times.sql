SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time
FROM stop_times
WHERE starts_with(trip_id, 'SF')
