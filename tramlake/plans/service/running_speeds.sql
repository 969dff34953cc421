SELECT route_id, hour(timestamp), list(speed_mph)
FROM (SELECT * FROM vehicles
      UNION ALL SELECT * FROM vehicle_archive ANTI JOIN vehicles USING (id, timestamp))
WHERE route_id <> '' AND year(timestamp) >= 1970 AND speed_mph > 0 AND speed_mph <= 50
GROUP BY ALL
