"""Row filters. All except the key and lookback filters are simple comparisons that support predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.text import strip
from pledgelake.schemas import BRONZE_CONTRACT


def is_active() -> Column:
    """Return whether a form is active, as opposed to cancelled or superseded."""
    return F.col("status") == 1


def is_confirmed() -> Column:
    """Return whether a form's actual price has been confirmed."""
    return F.col("actualprice_status") == 1


def is_priced() -> Column:
    """Return whether a form is active with a confirmed, positive price. May be null if an input is null."""
    return is_active() & is_confirmed() & (F.col("actual_price") > 0)


def is_pending_price() -> Column:
    """Return whether a form is active but not priced, including when its price or confirmation is null."""
    return is_active() & ~is_priced().eqNullSafe(True)


def extract_priced(contracts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the priced forms, selecting ``passthrough_cols`` followed by the sixteen bronze columns."""
    return contracts.filter(is_priced()).select(
        *passthrough_cols, *BRONZE_CONTRACT.names
    )


def filter_category(
    forms: DataFrame, item_type: str = "Bag", brand: str | None = None
) -> DataFrame:
    """Keep active forms that exactly match ``item_type`` and, if provided, ``brand``."""
    category_df = forms.filter(is_active() & (F.col("type") == item_type))
    return category_df if brand is None else category_df.filter(F.col("brand") == brand)


def filter_usable_amount(
    rows: DataFrame, amount: str, keep_negative: bool = False
) -> DataFrame:
    """Keep rows with a positive amount, or any non-zero amount if ``keep_negative``. Nulls are always dropped."""
    return rows.filter(F.col(amount) != 0 if keep_negative else F.col(amount) > 0)


def filter_lookback(
    rows: DataFrame, date_col: str, as_of: Column, days: int = 2
) -> DataFrame:
    """Keep rows whose ``date_col`` falls within the last ``days`` days, up to and including ``as_of``."""
    if days < 1:
        raise ValueError(f"the lookback must be at least one day, not {days}")
    # Use one predicate instead of two bounds, because Spark would evaluate a derived date column once per bound.
    return rows.filter(F.date_diff(as_of, date_col).isin(*range(days)))


def filter_valid_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is neither null nor blank."""
    return rows.filter(strip(key) != "")


def filter_unmapped(rows: DataFrame, mapped_col: str) -> DataFrame:
    """Keep rows where no rule populated ``mapped_col``."""
    return rows.filter(F.isnull(mapped_col))


def lookup_by_key(rows: DataFrame, key: str, *values: object) -> DataFrame:
    """Return the rows whose key is in a small set of ``values``."""
    return rows.filter(F.col(key).isin(*values))
