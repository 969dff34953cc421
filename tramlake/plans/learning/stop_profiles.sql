SELECT stop_id, avg(speed_mph) / 10, avg((current_status = 1)::INT), avg(occupancy) / 5
FROM vehicles
WHERE stop_id IS NOT NULL AND current_status IS NOT NULL
  AND speed_mph BETWEEN 0 AND 50 AND occupancy BETWEEN 0 AND 5
GROUP BY stop_id
HAVING count(*) >= 10
