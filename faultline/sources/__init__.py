"""Storage I/O for raw files, archived tables, the warehouse and exports."""
