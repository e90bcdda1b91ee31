-- The deployed datasets of the project that the folder describes.
SELECT dataset FROM deployed_datasets WHERE project = 'mart-prod'
