WITH layered AS (
    SELECT *, unnest([64, 256, 1024]) AS cells_per_degree
    FROM vehicles
    WHERE active
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
)
SELECT cells_per_degree,
       CAST(floor(lon * cells_per_degree) AS INT) AS cell_x,
       CAST(floor(lat * cells_per_degree) AS INT) AS cell_y,
       count(*) AS reports,
       count(DISTINCT vehicle_id) AS vehicle_count,
       avg(speed_mph) FILTER (WHERE speed_mph BETWEEN 0 AND 50) AS avg_speed,
       median(speed_mph) FILTER (WHERE speed_mph BETWEEN 0 AND 50) AS median_speed
FROM layered
GROUP BY ALL
