"""Shared job settings. The first three are defaults that job arguments can override."""

from datetime import date

from fleetloom.sources.schemas import CUSTOMERS, HISTORY, LOCATIONS, SNAPSHOT

# Reporting date. Used instead of the current date so that reruns are deterministic.
AS_OF = date(2024, 6, 30)

# Warehouse project that the directory of SQL files describes.
PROJECT = "mart-prod"

# Storage location for datasets created by a sync.
STORAGE_LOCATION = "south-1"

# Project, dataset and table names that views use to reference the fleet tables.
SOURCE_DATASET = ("raw-lake", "fleet_core")
SOURCE_TABLES = {
    "vehicles": SNAPSHOT,
    "assignments": HISTORY,
    "sites": LOCATIONS,
    "contacts": CUSTOMERS,
}
