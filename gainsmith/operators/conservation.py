"""Reconciliation checks that date assignment did not drop, duplicate or alter statement rows."""

from pyspark.sql import DataFrame

from gainsmith.operators import bags

_DATE_ASSIGNMENT_COLUMNS = ("trade_date", "date_group", "match_method")


def conservation_check(statements: DataFrame, gains: DataFrame) -> DataFrame:
    """Reconcile dated gains with the tagged statements and report pass or fail per account."""
    return bags.compare_tables(
        statements, gains.drop(*_DATE_ASSIGNMENT_COLUMNS), by=["account_id"]
    )


def conservation_differences(statements: DataFrame, gains: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between the statements and the dated gains."""
    return bags.diff_rows(statements, gains.drop(*_DATE_ASSIGNMENT_COLUMNS))
