WITH weeks AS (
    SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, count(*) AS row_count
    FROM vehicles
    GROUP BY ALL
)
SELECT week_start, week_start + 7 AS week_end,
       CAST(isoyear(week_start) AS INT) AS iso_year,
       CAST(week(week_start) AS INT) AS iso_week,
       'vehicles_partition_' || iso_year || '_w' || iso_week AS week_name,
       'vehicle_records/' || iso_year || '/' || iso_week || '.parquet' AS archive_key,
       row_count,
       week_start < DATE '2026-01-05' AS expired
FROM weeks
