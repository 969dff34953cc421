WITH reported AS (
    SELECT route_id, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicle_count
    FROM vehicles
    WHERE route_id IS NOT NULL
    GROUP BY route_id
),
resolved AS (
    SELECT *,
           route_id IN (SELECT route_id FROM routes) AS matches_id,
           coalesce((SELECT list(r.route_id ORDER BY r.route_id) FROM routes r
                     WHERE r.route_short_name = f.route_id), []) AS short_name_routes,
           (SELECT count(*) FROM routes r
            WHERE f.route_id IN (r.route_id, r.route_short_name)) AS reached
    FROM reported f
)
SELECT * EXCLUDE (reached),
       CASE WHEN reached > 1 THEN 'ambiguous'
            WHEN matches_id AND len(short_name_routes) > 0 THEN 'both'
            WHEN matches_id THEN 'id_only'
            WHEN len(short_name_routes) > 0 THEN 'short_name_only'
            ELSE 'unknown' END AS verdict
FROM resolved
