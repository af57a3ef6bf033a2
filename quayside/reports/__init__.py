"""Read-only reports on the loaded data and the load history."""
