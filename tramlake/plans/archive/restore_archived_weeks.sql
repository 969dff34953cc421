WITH both_tiers AS (
    SELECT *, 'hot' AS tier FROM vehicles
    UNION ALL
    SELECT *, 'archive' FROM vehicle_archive
)
SELECT * REPLACE (
    CASE WHEN count(*) OVER (PARTITION BY id, timestamp) > 1 THEN 'both' ELSE tier END AS tier)
FROM both_tiers b
WHERE timestamp >= TIMESTAMP '2025-12-08' AND timestamp < TIMESTAMP '2026-01-05'
QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY b.tier = 'hot' DESC) = 1
