"""Catalogue ETL, checks and reports on Spark."""
