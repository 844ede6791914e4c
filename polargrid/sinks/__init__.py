"""Writers for partitioned tables, tables with atomic merges, and array exports."""
