SELECT *
FROM {{vehicle_mart_incremental}}
QUALIFY date_snapshot = max(date_snapshot) OVER ()
