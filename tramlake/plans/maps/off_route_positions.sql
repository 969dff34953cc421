WITH points AS (
    SELECT shape_id, shape_pt_sequence, shape_pt_lat AS lat, shape_pt_lon AS lon FROM shape_points
),
segments AS (
    SELECT shape_id, lat AS lat1, lon AS lon1,
           coalesce(lead(lat) OVER w, lat) AS lat2, coalesce(lead(lon) OVER w, lon) AS lon2
    FROM points
    WHERE shape_pt_sequence IS NOT NULL
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
    WINDOW w AS (PARTITION BY shape_id ORDER BY shape_pt_sequence, lon, lat)
),
trip_shapes AS (
    SELECT trip_id, min(shape_id) AS shape_id FROM trips GROUP BY trip_id
),
planar AS (
    SELECT id, timestamp, vehicle_id, shape_id,
           111195 * (lon1 - lon) * cos(radians(lat)) AS x, 111195 * (lat1 - lat) AS y,
           111195 * (lon2 - lon1) * cos(radians(lat)) AS dx, 111195 * (lat2 - lat1) AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE greatest(0, least(1, -(x * dx + y * dy) / (dx * dx + dy * dy))) END AS along
    FROM vehicles v
    JOIN trip_shapes t ON t.trip_id = 'SF:' || v.trip_id
    JOIN segments USING (shape_id)
    WHERE v.trip_id <> ''
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
),
nearest AS (
    SELECT id, timestamp, vehicle_id, shape_id,
           min(sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2))) AS metres
    FROM planar
    GROUP BY ALL
)
SELECT * EXCLUDE (metres),
       CASE WHEN metres < 0.01 THEN 0 ELSE metres END AS offset_m, metres > 100 AS off_route
FROM nearest
