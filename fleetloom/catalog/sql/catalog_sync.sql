-- A sync does exactly what its dry run lists.
SELECT * FROM {{sync_dry_run}}
