"""Data sources and sinks: landed tables, drop folders, scratch space and the table store."""
