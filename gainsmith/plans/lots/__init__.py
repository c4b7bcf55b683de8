"""Lot-level gains and holdings."""
