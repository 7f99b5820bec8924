"""A Spark data warehouse and failure analytics for industrial equipment sensor logs."""
