"""Input readers, and writers for tables, sheets and exports."""
