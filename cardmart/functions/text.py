"""Text cleaning for labels typed at the till."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.config import UNKNOWN

# A character that never survives strip_label; it marks word starts that
# initcap would otherwise miss.
_MARK = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_unknown(c, placeholder: str = UNKNOWN) -> Column:
    """NULL becomes the placeholder; every other value, empty text included, stays."""
    return F.coalesce(_col(c).cast("string"), F.lit(placeholder))


def strip_label(c) -> Column:
    """Keep ASCII letters, digits, space, colon and caret; nothing is trimmed."""
    return F.regexp_replace(_col(c), r"[^0-9A-Za-z :^]", "")


def strip_identifier(c) -> Column:
    """Keep ASCII letters and digits only."""
    return F.regexp_replace(_col(c), r"[^0-9A-Za-z]", "")


def title_case(c) -> Column:
    """Upper-case the first character of each run between spaces, colons and
    carets and lower-case the rest.

    ``initcap`` only starts words after a space, so a marker and a space are
    put after every colon and caret, the text is capitalised, and the inserted
    pairs are removed again.  Input must already be stripped (strip_label), so
    the marker cannot occur in it.
    """
    marked = F.regexp_replace(_col(c), r"([:^])", "$1" + _MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))


def clean_label(c) -> Column:
    """Staging rule for product and category names: strip, title-case, fill."""
    return fill_unknown(title_case(strip_label(c)))


def is_status(c, status: str) -> Column:
    """Exact status match: case and blanks matter, so 'Accepted ' is not 'accepted'."""
    return _col(c) == F.lit(status)


def is_accepted(c="transaction_last_status") -> Column:
    """Only the exact text 'accepted' counts as a sale."""
    return is_status(c, "accepted")


def product_key_text(store_id, sku, name, separator: str = "") -> Column:
    """Product key: the store id in decimal digits, then sku and name.

    With the default empty separator, keys of different products can
    collide; a separator such as '|' keeps them apart.
    """
    return F.concat_ws(separator, _col(store_id).cast("string"), _col(sku), _col(name)) \
        if separator else F.concat(_col(store_id).cast("string"), _col(sku), _col(name))
