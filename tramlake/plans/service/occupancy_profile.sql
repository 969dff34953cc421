WITH readings AS (
    SELECT *
    FROM (SELECT *, 0 AS tier FROM vehicles UNION ALL SELECT *, 1 FROM vehicle_archive)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY tier, id DESC) = 1
),
codes AS (
    SELECT route_id, direction_id, isodow(timestamp) > 5 AS weekend,
           CAST(hour(timestamp) AS INT) AS report_hour, occupancy, count(*) AS n
    FROM readings
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND route_id <> '' AND occupancy BETWEEN 0 AND 5
    GROUP BY ALL
)
SELECT route_id, direction_id, weekend, report_hour,
       CAST(sum(n) AS BIGINT) AS reports,
       CAST(sum(CASE WHEN occupancy >= 3 THEN n ELSE 0 END) AS BIGINT) AS crowded_reports,
       crowded_reports / reports AS crowded_share,
       first(occupancy ORDER BY n DESC, occupancy) AS usual_occupancy
FROM codes
GROUP BY route_id, direction_id, weekend, report_hour
