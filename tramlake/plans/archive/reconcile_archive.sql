WITH paired AS (
    SELECT timestamp,
           CASE WHEN a.vehicle_id IS NULL THEN 'hot_only'
                WHEN v.vehicle_id IS NULL THEN 'archive_only'
                WHEN v IS NOT DISTINCT FROM a THEN 'identical'
                ELSE 'different' END AS kind
    FROM vehicles v
    FULL JOIN vehicle_archive a USING (id, timestamp)
)
SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
       count(*) FILTER (WHERE kind = 'hot_only') AS hot_only,
       count(*) FILTER (WHERE kind = 'archive_only') AS archive_only,
       count(*) FILTER (WHERE kind = 'identical') AS identical,
       count(*) FILTER (WHERE kind = 'different') AS different,
       count(*) FILTER (WHERE kind IN ('hot_only', 'different')) = 0 AS safe_to_drop
FROM paired
GROUP BY week_start
