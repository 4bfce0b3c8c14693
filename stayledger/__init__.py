"""Billing, occupancy, data quality and front-desk processing for lodging data on Apache Spark."""
