SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS reports
FROM vehicles
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC) = 1
