"""Read-only reports for dashboards, statements, settlement and service levels."""
