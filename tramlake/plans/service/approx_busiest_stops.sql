WITH counted AS (
    SELECT stop_id, count(*) AS report_estimate,
           (SELECT count(stop_id) FROM vehicles) AS total_reports
    FROM vehicles
    WHERE stop_id IS NOT NULL
    GROUP BY stop_id
)
SELECT c.stop_id, s.name, report_estimate, total_reports
FROM counted c
LEFT JOIN stops s ON s.stop_id = CAST(c.stop_id AS VARCHAR)
WHERE report_estimate >= 0.00175::DOUBLE * total_reports
