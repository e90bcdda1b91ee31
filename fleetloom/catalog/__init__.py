"""Apply sync plans to a persisted catalog and serve SQL files as queryable views."""
