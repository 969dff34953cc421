SELECT stop_id, name, lat, lon,
       row_number() OVER (ORDER BY name NULLS LAST, stop_id) AS list_position
FROM stops
