WITH sent AS (
    SELECT DISTINCT ON (poll_id, entity_index) vehicle AS v FROM feed_entities
),
accepted AS (
    SELECT coalesce(v.vehicle.id, '') AS vehicle_id, coalesce(v.timestamp, 0) AS seconds
    FROM sent
    WHERE v.vehicle IS NOT NULL
      AND greatest(length(v.vehicle.id), length(v.trip.route_id), length(v.trip.trip_id), 0) <= 50
      AND (v.stop_id IS NULL OR (regexp_full_match(v.stop_id, ' *[+-]?[0-9]+ *')
                                 AND TRY_CAST(v.stop_id AS INT) IS NOT NULL))
      AND coalesce(v.trip.direction_id, 0) BETWEEN -32768 AND 32767
      AND coalesce(v.current_status, 0) BETWEEN -32768 AND 32767
      AND coalesce(v.occupancy_status, 0) BETWEEN -32768 AND 32767
      AND coalesce(v.current_stop_sequence, 0) BETWEEN -2147483648 AND 2147483647
      AND coalesce(v.timestamp, 0) BETWEEN 0 AND 253402300799
),
stored AS (
    SELECT vehicle_id, timestamp, false AS added FROM vehicles
    UNION ALL
    SELECT vehicle_id, timezone('America/Los_Angeles', to_timestamp(seconds)), true FROM accepted
)
SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
       CAST(isoyear(timestamp) AS INT) AS iso_year,
       CAST(week(timestamp) AS INT) AS iso_week,
       count(*) FILTER (WHERE NOT added) AS rows_before,
       count(*) FILTER (WHERE added) AS rows_added,
       count(*) AS rows_after,
       count(DISTINCT vehicle_id) AS vehicles_after
FROM stored
GROUP BY ALL
