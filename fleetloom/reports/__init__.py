"""Reports for the operations, finance and account teams, built from the mart and its sources."""
