"""Column expressions used across the model: all built-in, JVM-side functions."""

from cardmart.functions.text import (clean_label, fill_unknown, is_accepted, is_status,
                                     product_key_text, strip_identifier,
                                     strip_label, title_case)
from cardmart.functions.privacy import pseudonym, unknown_pseudonym
from cardmart.functions.timeops import (minutes_between, month_start, on_or_after,
                                        seconds_between)
from cardmart.functions.numeric import fill_sentinel, round_half_up

__all__ = [
    "clean_label", "fill_unknown", "is_accepted", "is_status", "product_key_text", "strip_identifier", "strip_label", "title_case",
    "pseudonym", "unknown_pseudonym", "minutes_between", "month_start", "on_or_after",
    "seconds_between", "fill_sentinel", "round_half_up",
]
