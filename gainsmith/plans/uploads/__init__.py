"""Parsing and comparison of uploaded broker exports."""
