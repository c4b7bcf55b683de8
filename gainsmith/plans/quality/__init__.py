"""Data cleaning and quality checks for trades and statements."""
