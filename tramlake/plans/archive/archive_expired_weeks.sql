WITH keyed AS (
    SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start,
           v.vehicle_id IS NOT NULL AS is_hot, a.vehicle_id IS NOT NULL AS is_archived,
           timestamp < TIMESTAMP '2026-01-05' AS expired
    FROM vehicles v
    FULL JOIN vehicle_archive a USING (id, timestamp)
)
SELECT week_start,
       CAST(isoyear(week_start) AS INT) AS iso_year,
       CAST(week(week_start) AS INT) AS iso_week,
       expired,
       count(*) FILTER (WHERE is_hot AND expired) AS exported_rows,
       count(*) FILTER (WHERE is_archived OR expired) AS archive_rows,
       count(*) FILTER (WHERE is_hot AND NOT expired) AS hot_rows
FROM keyed
GROUP BY ALL
