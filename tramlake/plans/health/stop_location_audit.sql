WITH observed AS (
    SELECT CAST(stop_id AS VARCHAR) AS stop_id, count(*) AS reports,
           median(lat) AS observed_lat, median(lon) AS observed_lon
    FROM vehicles
    WHERE current_status = 1 AND stop_id IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    GROUP BY stop_id
)
SELECT coalesce(o.stop_id, s.stop_id) AS stop_id, coalesce(o.reports, 0) AS reports,
       observed_lat, observed_lon, name,
       CASE WHEN o.reports > 0
             AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
           THEN 2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(lat - observed_lat) / 2), 2)
               + cos(radians(observed_lat)) * cos(radians(lat))
                 * pow(sin(radians(lon - observed_lon) / 2), 2))))
       END AS offset_m,
       CASE WHEN s.stop_id IS NULL THEN 'unknown_stop'
            WHEN o.stop_id IS NULL THEN 'unobserved'
            WHEN offset_m IS NULL THEN 'unlocated'
            WHEN o.reports <= 5 THEN 'thin_evidence'
            WHEN offset_m > 50 THEN 'misplaced'
            ELSE 'confirmed' END AS verdict
FROM observed o
FULL JOIN stops s ON s.stop_id = o.stop_id
