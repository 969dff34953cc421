WITH calls AS (
    SELECT trip_id, stop_sequence, min(stop_id) AS stop_id
    FROM stop_times
    WHERE stop_sequence IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY trip_id, stop_sequence
),
patterns AS (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS stop_ids FROM calls GROUP BY trip_id
),
used AS (
    SELECT route_id, direction_id, stop_ids,
           count(DISTINCT trip_id) AS trip_count, min(trip_id) AS first_trip_id
    FROM patterns
    JOIN trips USING (trip_id)
    GROUP BY ALL
)
SELECT route_id, direction_id,
       CAST(row_number() OVER (PARTITION BY route_id, direction_id
                               ORDER BY trip_count DESC, first_trip_id) AS INT) AS pattern_rank,
       stop_ids, trip_count, first_trip_id
FROM used
