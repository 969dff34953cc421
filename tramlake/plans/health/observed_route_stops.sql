SELECT route_id,
       CAST(list_sort(list(DISTINCT stop_id)) AS VARCHAR[]) AS stops,
       count(*) AS reports,
       count(DISTINCT vehicle_id) AS vehicle_count
FROM vehicles
WHERE stop_id IS NOT NULL
GROUP BY route_id
HAVING reports > 5 AND vehicle_count > 1
