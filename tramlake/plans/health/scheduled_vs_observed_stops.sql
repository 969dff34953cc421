WITH home AS (
    SELECT * FROM routes WHERE agency_id = 'SF'
),
scheduled AS (
    SELECT route_id, stop_id, count(DISTINCT trip_id) AS trip_count
    FROM home JOIN trips USING (route_id) JOIN stop_times USING (trip_id)
    WHERE stop_id IS NOT NULL
    GROUP BY ALL
),
observed AS (
    SELECT h.route_id, CAST(v.stop_id AS VARCHAR) AS stop_id, count(*) AS report_count
    FROM home h JOIN vehicles v ON v.route_id IN (h.route_id, h.route_short_name)
    WHERE v.stop_id IS NOT NULL
    GROUP BY ALL
)
SELECT route_id, stop_id,
       CASE WHEN trip_count IS NULL THEN 'observed_only'
            WHEN report_count IS NULL THEN 'scheduled_only'
            ELSE 'both' END AS status,
       coalesce(trip_count, 0) AS scheduled_trips,
       coalesce(report_count, 0) AS reports
FROM scheduled
FULL JOIN observed USING (route_id, stop_id)
