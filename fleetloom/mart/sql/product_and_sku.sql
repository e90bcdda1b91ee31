SELECT vehicle_id, date_snapshot,
    product, vehicle_sku, make_model, make_model_detail
FROM {{real_rows}}
