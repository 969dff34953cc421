WITH history AS (
    SELECT * FROM vehicles
    UNION ALL
    SELECT * FROM vehicle_archive a
    WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.id = a.id AND v.timestamp = a.timestamp)
),
sizes AS (
    SELECT timestamp, count(*) AS size FROM history GROUP BY timestamp
)
SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
       CAST(sum(size) AS BIGINT) AS total_rows,
       count(*) AS snapshots,
       min(timestamp) AS min_timestamp,
       max(timestamp) AS max_timestamp,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 1000000 AS span_seconds,
       avg(size) AS mean_rows,
       stddev_samp(size) AS stddev_rows,
       min(size) AS min_rows,
       quantile_cont(size, 0.25) AS p25_rows,
       quantile_cont(size, 0.5) AS p50_rows,
       quantile_cont(size, 0.75) AS p75_rows,
       max(size) AS max_rows
FROM sizes
GROUP BY week_start
