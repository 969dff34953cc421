WITH keyed AS (
    SELECT 'trips' AS table_name, trip_id AS key_id, NULL::INT AS key_sequence,
           trip_id IS NULL AS has_null, count(*) AS row_count, count(DISTINCT t) AS versions
    FROM trips t GROUP BY trip_id
    UNION ALL
    SELECT 'stop_times', trip_id, stop_sequence,
           trip_id IS NULL OR stop_sequence IS NULL, count(*), count(DISTINCT t)
    FROM stop_times t GROUP BY trip_id, stop_sequence
    UNION ALL
    SELECT 'shape_points', shape_id, shape_pt_sequence,
           shape_id IS NULL OR shape_pt_sequence IS NULL, count(*), count(DISTINCT t)
    FROM shape_points t GROUP BY shape_id, shape_pt_sequence
)
SELECT table_name, key_id, key_sequence,
       CASE WHEN has_null THEN 'null_key' ELSE 'repeated_key' END AS problem, row_count, versions
FROM keyed
WHERE has_null OR row_count > 1
