SELECT DISTINCT * EXCLUDE (id) FROM vehicles
