SELECT vehicle_id, date_snapshot,
    product_family
FROM {{family_rows}}
