SELECT vehicle_id, history_date, covering_rows, if(covering_rows = 1, contact_id, NULL) AS contact_id
FROM {{life_days}}
