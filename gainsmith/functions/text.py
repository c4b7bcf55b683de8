"""Locale-independent string expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalize_identifier(text: Column) -> Column:
    """Trim surrounding spaces from an identifier and uppercase its ASCII letters."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)


def format_decimal(amount: Column) -> Column:
    """Format a decimal without trailing zeros, keeping at least one place: ``40.0``, ``-7.125``."""
    return F.regexp_replace(amount.cast("string"), r"(\.[0-9]+?)0+$", "$1")


def safe_folder_name(label: Column) -> Column:
    """Build a readable directory name that is valid on any file system and unique per label."""
    slug = F.substring(F.regexp_replace(label, "[^A-Za-z0-9]+", "-"), 1, 48)
    return F.coalesce(
        F.concat(slug, F.lit("_"), F.substring(F.sha2(label, 256), 1, 16)),
        F.lit("unassigned"),
    )
