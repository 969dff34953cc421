WITH both_tiers AS (
    SELECT *, true AS incoming FROM vehicles
    UNION ALL
    SELECT *, false FROM vehicle_archive
)
SELECT * EXCLUDE (incoming),
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER (PARTITION BY vehicle_id) THEN 'inserted'
            ELSE 'updated' END AS action
FROM both_tiers
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY timestamp DESC, id DESC, incoming DESC) = 1
