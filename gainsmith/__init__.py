"""Assign sale dates, validate and compute tax on realised capital gains across a rate change, on Spark."""

from gainsmith.policy import CUTOFF_DAY_BEFORE, ENACTED, HALF_EVEN, TaxPolicy

__all__ = ["CUTOFF_DAY_BEFORE", "ENACTED", "HALF_EVEN", "TaxPolicy"]
