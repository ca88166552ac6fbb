"""Pseudonyms for sensitive values (addresses, card numbers, cvv)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.config import UNKNOWN


def pseudonym(c, salt: str = "") -> Column:
    """Deterministic 60-bit integer standing for a text value.

    The first 15 hex digits of the SHA-256 digest of ``salt || text``, read
    as a number.  Equal texts give equal values; distinct texts collide with
    negligible probability.  Without a secret salt, a small value space (such
    as three-digit codes) can be recovered by trying every value, so this is
    pseudonymisation, not anonymisation.
    """
    text = c if isinstance(c, Column) else F.col(c)
    text = text.cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def unknown_pseudonym(salt: str = "") -> Column:
    """The pseudonym that a missing value (filled with 'Unknown') receives."""
    return pseudonym(F.lit(UNKNOWN), salt)
