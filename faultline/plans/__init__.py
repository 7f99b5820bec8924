"""ETL jobs that load and refresh the warehouse: raw files to silver tables to the gold star schema."""
