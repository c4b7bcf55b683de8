"""Tax reports and what-if comparisons."""
