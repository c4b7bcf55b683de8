"""Tax and matching rules used to configure every job."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_TERM = "short_term"
LONG_TERM = "long_term"
TERMS = (SHORT_TERM, LONG_TERM)
RATE_NAMES = (
    "short_rate_before",
    "short_rate_after",
    "long_rate_before",
    "long_rate_after",
)


def select_tax_rate(
    is_before: Column,
    short_rate_before: Column,
    short_rate_after: Column,
    long_rate_before: Column,
    long_rate_after: Column,
) -> Column:
    """Select the tax rate based on the row's ``type`` and whether it precedes the rate change."""
    short_rate = F.when(is_before, short_rate_before).otherwise(short_rate_after)
    long_rate = F.when(is_before, long_rate_before).otherwise(long_rate_after)
    rate = F.when(F.col("type") == SHORT_TERM, short_rate).otherwise(long_rate)
    return rate.cast("decimal(5,4)")


@dataclass(frozen=True)
class TaxPolicy:
    """Tax rules for a financial year that is split into two periods by a rate change.

    Attributes:
        cutoff: Date of the rate change.
        cutoff_inclusive: Whether sales on the cutoff date are taxed at the old rates.
        label_format: ``strftime`` format for the cutoff date in the two period labels.
        series_marker: Marker that the exchange adds to traded symbols but statements omit.
        long_term_days: Holdings held for more than this many days are long-term.
        round_each_trade: Whether to round each trade value to two decimal places before summing.
            If false, sums are exact and an empty sum is 0 rather than null.
        half_even: Whether to use half-even rounding instead of half-up (away from zero).
        round_long_term_values: Whether to publish long-term sell values as rounded for matching.
        count_null_symbols: Whether report row counts include rows with a null symbol.
    """

    cutoff: date = date(2024, 7, 23)
    cutoff_inclusive: bool = False
    label_format: str = "%Y-%m-%d"
    year_start: date = date(2024, 4, 1)
    year_end: date = date(2025, 3, 31)

    # Statutory rates and tax-free long-term allowances before and after the cutoff.
    short_rate_before: Decimal = Decimal("0.15")
    short_rate_after: Decimal = Decimal("0.20")
    long_rate_before: Decimal = Decimal("0.10")
    long_rate_after: Decimal = Decimal("0.125")
    allowance_before: Decimal = Decimal(100_000)
    allowance_after: Decimal = Decimal(125_000)

    series_marker: str = "-BE"
    long_term_days: int = 365
    round_each_trade: bool = True
    half_even: bool = False
    round_long_term_values: bool = False
    count_null_symbols: bool = True

    def __post_init__(self) -> None:
        for name in RATE_NAMES:
            rate = Decimal(str(getattr(self, name)))
            if rate != round(rate, 4):
                raise ValueError(f"{name} has more than four decimal places: {rate}")

    @property
    def before(self) -> str:
        """Label for the period before the rate change."""
        return f"Before {self.cutoff.strftime(self.label_format)}"

    @property
    def after(self) -> str:
        """Label for the period after the rate change."""
        return f"After {self.cutoff.strftime(self.label_format)}"

    @property
    def new_rates_from(self) -> date:
        """First date on which the new rates apply."""
        return self.cutoff + timedelta(days=1) if self.cutoff_inclusive else self.cutoff

    def period_of(self, date_col: Column) -> Column:
        """Return the period label for a date. Null dates default to the new-rate period."""
        return F.when(date_col < F.lit(self.new_rates_from), self.before).otherwise(
            self.after
        )

    def term_of(self, buy_date: Column, sell_date: Column) -> Column:
        """Classify a holding as short-term or long-term from its buy and sell dates."""
        is_long_term = F.datediff(sell_date, buy_date) > self.long_term_days
        return F.when(is_long_term, LONG_TERM).otherwise(SHORT_TERM)

    def base_symbol(self, traded_symbol: Column) -> Column:
        """Remove all series markers from a traded symbol to match the statement format."""
        return F.replace(traded_symbol, F.lit(self.series_marker), F.lit(""))

    def to_cents(self, amount: Column) -> Column:
        """Round an amount to two decimal places using this policy's rounding mode."""
        return F.bround(amount, 2) if self.half_even else F.round(amount, 2)

    def rate(self, is_before: Column) -> Column:
        """Return the tax rate for the row's ``type``, before or after the rate change."""
        return select_tax_rate(
            is_before, *(F.lit(getattr(self, name)) for name in RATE_NAMES)
        )

    def tax_at(self, net_gain: Column, rate: Column) -> Column:
        """Compute tax on a net gain at the given rate, returning 0 for a loss or null gain."""
        return (
            F.when(net_gain > 0, self.to_cents(net_gain * rate))
            .otherwise(0)
            .cast("decimal(28,2)")
        )

    def tax_on(self, net_gain: Column) -> Column:
        """Compute tax on a net gain at the rate for the row's ``date_group`` and ``type``."""
        return self.tax_at(net_gain, self.rate(F.col("date_group") == self.before))


ENACTED = TaxPolicy()
CUTOFF_DAY_BEFORE = TaxPolicy(cutoff_inclusive=True, label_format="%d-%B-%Y")
HALF_EVEN = TaxPolicy(
    round_each_trade=False,
    half_even=True,
    round_long_term_values=True,
    count_null_symbols=False,
)
