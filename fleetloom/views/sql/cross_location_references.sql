SELECT DISTINCT r.project, r.dataset, view_name, own.storage_location, ref_project, ref_dataset,
    other.storage_location AS ref_location
FROM {{view_dependencies}} AS r
JOIN deployed_datasets AS own ON own.project = r.project AND own.dataset = r.dataset
JOIN deployed_datasets AS other ON other.project = ref_project AND other.dataset = ref_dataset
WHERE own.storage_location <> other.storage_location
