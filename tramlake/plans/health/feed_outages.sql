WITH history AS (
    SELECT * FROM vehicles
    UNION ALL
    SELECT * FROM vehicle_archive a
    WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.id = a.id AND v.timestamp = a.timestamp)
),
snapshots AS (
    SELECT timestamp, count(DISTINCT vehicle_id) AS fleet
    FROM history
    WHERE timestamp >= TIMESTAMP '1970-01-01'
    GROUP BY timestamp
),
gaps AS (
    SELECT lag(timestamp) OVER (ORDER BY timestamp) AS gap_start, timestamp AS gap_end,
           lag(fleet) OVER (ORDER BY timestamp) AS vehicles_before, fleet AS vehicles_after
    FROM snapshots
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       vehicles_before, vehicles_after
FROM gaps
WHERE gap_end > gap_start + INTERVAL 180 SECOND
