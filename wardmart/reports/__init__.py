"""Analytical queries on the source tables and the star schema. Reports are lazy and read-only."""
