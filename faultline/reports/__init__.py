"""Failure reports: the four core business questions, fleet overviews, trends and estimates."""
