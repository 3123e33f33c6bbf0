"""ECG signal text to a numeric array, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


SAMPLE_SEPARATOR = ", "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signal_tokens(c) -> Column:
    """Split on comma-space and drop empty tokens at the end (a trailing
    separator adds nothing). Null when the text is null or empty."""
    tokens = F.split(_col(c), SAMPLE_SEPARATOR, -1)
    # position, counted from the end, of the last non-empty token
    from_end = F.array_position(F.reverse(F.transform(tokens, lambda t: t != F.lit(""))), True)
    keep = F.size(tokens) - from_end + 1
    return F.when(from_end > 0, F.slice(tokens, 1, keep))


def parse_signal(c) -> Column:
    """Array of samples, or null when the text is null, empty, or holds a
    token that is not a decimal number (NaN and infinities included).

    One character-class test per reading rejects any letter other than an
    exponent mark (so NaN, Infinity, hex and type suffixes never pass the
    cast); each sample is then one cast, null when it is not a number.
    """
    text = _col(c)
    tokens = signal_tokens(text)
    values = F.transform(tokens, lambda t: F.trim(t).try_cast("double"))
    plain_chars = ~text.rlike(r"[^0-9eE+\-., ]")
    numbers = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))))
    return F.when(plain_chars & numbers, values)
