"""Numeric helpers: sentinel fills, rounding and guarded division."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.config import AMOUNT_SENTINEL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_sentinel(c, sentinel: int = AMOUNT_SENTINEL) -> Column:
    """NULL becomes the sentinel number, in the column's own type."""
    col = _col(c)
    return F.coalesce(col, F.lit(sentinel).cast("long")) if sentinel is not None else col


def round_half_up(c, digits: int, decimal_type: str | None = None) -> Column:
    """Round half away from zero (``round``, not banker's ``bround``)."""
    out = F.round(_col(c), digits)
    return out.cast(decimal_type) if decimal_type else out
