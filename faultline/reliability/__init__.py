"""Reliability analyses: incidents, outages, lifetimes, sensor co-failures and failure origins."""
