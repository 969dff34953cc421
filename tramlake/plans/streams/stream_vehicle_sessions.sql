WITH flagged AS (
    SELECT *,
           timestamp > lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp)
                       + INTERVAL 600 SECOND AS after_silence
    FROM vehicles
    WHERE timestamp >= TIMESTAMP '1970-01-01' AND vehicle_id <> ''
),
numbered AS (
    SELECT *,
           count(*) FILTER (WHERE after_silence) OVER (PARTITION BY vehicle_id ORDER BY timestamp)
               AS session
    FROM flagged
)
SELECT vehicle_id,
       min(timestamp) AS started_at,
       max(timestamp) AS ended_at,
       count(*) AS reports,
       count(*) FILTER (WHERE active) AS active_reports,
       count(DISTINCT nullif(trip_id, '')) AS trip_count
FROM numbered
GROUP BY vehicle_id, session
