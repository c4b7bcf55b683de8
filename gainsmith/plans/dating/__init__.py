"""Queries for each stage of assigning dates to gains and validating the result."""
