WITH archived AS (
    SELECT id, timestamp FROM vehicle_archive
    UNION SELECT id, timestamp FROM vehicles WHERE timestamp < DATE '2026-01-05'
),
snapshots AS (SELECT timestamp, count(*) AS size FROM archived GROUP BY timestamp)
SELECT isoyear(timestamp)::INT AS iso_year, count(DISTINCT week(timestamp)) AS weeks,
       sum(size)::BIGINT AS total_rows,
       min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
       date_sub('second', min_timestamp, max_timestamp) AS span_seconds,
       count(*) AS unique_timestamps, avg(size) AS mean_rows, stddev_samp(size) AS stddev_rows,
       min(size) AS min_rows, quantile_cont(size, 0.25) AS p25_rows,
       quantile_cont(size, 0.5) AS p50_rows, quantile_cont(size, 0.75) AS p75_rows,
       max(size) AS max_rows
FROM snapshots
GROUP BY iso_year
