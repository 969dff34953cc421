WITH calls AS (
    SELECT trip_id, stop_sequence, min(stop_id) AS stop_id,
           min(CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
                   split_part(arrival_time, ':', 1)::INT * 3600
                   + split_part(arrival_time, ':', 2)::INT * 60
                   + split_part(arrival_time, ':', 3)::INT
               END) AS arrival,
           min(CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN
                   split_part(departure_time, ':', 1)::INT * 3600
                   + split_part(departure_time, ':', 2)::INT * 60
                   + split_part(departure_time, ':', 3)::INT
               END) AS departure,
           coalesce(arrival, departure) AS due, coalesce(departure, arrival) AS leaves,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY trip_id, stop_sequence
),
timepoints AS (
    SELECT trip_id, place, due, leaves FROM calls WHERE due IS NOT NULL
)
SELECT c.trip_id, stop_sequence, stop_id,
       coalesce(c.due,
                b.leaves + (a.due - b.leaves) * (c.place - b.place) // (a.place - b.place))::INT
           AS arrival_seconds,
       c.due IS NOT NULL AS published
FROM calls c
ASOF LEFT JOIN timepoints b ON b.trip_id = c.trip_id AND c.place > b.place
ASOF LEFT JOIN timepoints a ON a.trip_id = c.trip_id AND c.place < a.place
