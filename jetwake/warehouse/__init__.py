"""Warehouse layer: staging, the star schema, load jobs and KPI queries."""
