WITH sent AS (
    SELECT poll_id, entity_index, vehicle AS v,
           CASE WHEN coalesce(vehicle.timestamp, 0) BETWEEN 0 AND 253402300799
                THEN timezone('UTC', make_timestamp(coalesce(vehicle.timestamp, 0) * 1000000))
           END AS event_time
    FROM feed_entities
    WHERE vehicle IS NOT NULL
)
SELECT poll_id, entity_index,
       CASE WHEN v.vehicle IS NOT NULL THEN coalesce(v.vehicle.id, '') END AS vehicle_id,
       CASE WHEN v.trip IS NOT NULL THEN coalesce(v.trip.route_id, '') END AS route_id,
       CASE WHEN v.position IS NOT NULL THEN coalesce(v.position.latitude::DOUBLE, 0) END AS lat,
       CASE WHEN v.position IS NOT NULL THEN coalesce(v.position.longitude::DOUBLE, 0) END AS lon,
       v.position.bearing::DOUBLE AS bearing,
       v.position.speed::DOUBLE AS speed_mph,
       timezone('America/Los_Angeles', event_time) AS timestamp,
       coalesce(v.trip.trip_id, '') <> '' AS active,
       CASE WHEN v.trip IS NOT NULL THEN coalesce(v.trip.trip_id, '') END AS trip_id,
       CASE WHEN v.trip IS NOT NULL THEN coalesce(v.trip.direction_id, 0) END AS direction_id,
       v.current_stop_sequence, v.current_status, v.stop_id, v.occupancy_status AS occupancy,
       event_time
FROM sent
