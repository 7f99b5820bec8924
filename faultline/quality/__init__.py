"""Data quality checks that report what loads and joins silently drop, duplicate or set to null."""
