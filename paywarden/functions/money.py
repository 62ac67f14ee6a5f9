"""Column expressions for amounts and currencies."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paywarden.functions.text import text_or_default
from paywarden.schemas import AMOUNT_TYPE, TOTAL_TYPE

DEFAULT_CURRENCY = "USD"


def currency_or_default() -> Column:
    """Return `currency` unchanged, or the default currency if it is blank."""
    return text_or_default("currency", F.lit(DEFAULT_CURRENCY))


def finite_or_null(number: Column | str) -> Column:
    """Return `number`, or null if it is NaN or infinite."""
    number = F.col(number) if isinstance(number, str) else number
    return F.when(F.abs(number) < float("inf"), number)


def to_decimal_amount(number: Column | str) -> Column:
    """Cast a double to a decimal amount, rounding half up. Return null if it is not finite or overflows."""
    return finite_or_null(number).try_cast(AMOUNT_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
