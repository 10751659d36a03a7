"""Warehouse models, loads, reports and the jobs that run them over a data folder."""
