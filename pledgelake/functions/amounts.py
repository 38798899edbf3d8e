"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def effective_price(
    actual: Column | str = "actual_price", estimate: Column | str = "estimate_amount"
) -> Column:
    """Return the confirmed price, falling back to the appraiser's estimate if it is null. A price of 0 is kept."""
    return F.coalesce(actual, estimate)


def finite_or_null(amount: Column) -> Column:
    """Return the amount, or null if it is infinite or NaN."""
    return F.when(F.abs(amount) < float("inf"), amount)
