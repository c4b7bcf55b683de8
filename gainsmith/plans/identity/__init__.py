"""Entity resolution for renamed symbols and linked accounts."""
