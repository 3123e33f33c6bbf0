"""Strict number parsing and number formatting as column expressions.

All functions return :class:`pyspark.sql.Column` objects built from Spark's
built-in functions, so they run inside whole-stage code generation and need
no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as sensor files write it: optional sign, digits with an
# optional point (or a leading point), optional exponent; letter case is free.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


# A plain integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip(c) -> Column:
    """Text without white space of any kind at either end."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strip_where_needed(c) -> Column:
    """What :func:`strip` gives, sooner for texts that begin and end with
    other characters than white space."""
    c = _col(c)
    return F.when((c >= "!") & (F.substring(c, -1, 1) >= "!"), c).otherwise(strip(c))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trimmed text as a double; null for null, empty, non-numeric text,
    NaN and infinities (including overflow such as ``1e999``)."""
    t = strip(c)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_whole(c, to: str = "int") -> Column:
    """Trimmed text as a whole number: a decimal with no fractional part, so
    ``2024015.0`` gives 2024015; anything else, or an overflow, is null."""
    v = parse_decimal(c)
    w = v.try_cast(to)
    return F.when(w.cast("double") == v, w)


def is_decimal_text(c) -> Column:
    """True when the trimmed text is a decimal number (see DECIMAL_PATTERN)."""
    return strip(c).rlike(DECIMAL_PATTERN)


def _roundtrip_digits(x: Column) -> Column:
    """The fewest significant digits (15, 16 or 17) whose rounding reads back
    as the same double; 15 digits are then stripped of trailing zeros."""
    c15 = F.format_string("%.14e", x)
    c16 = F.format_string("%.15e", x)
    c17 = F.format_string("%.16e", x)
    return (F.when(c15.try_cast("double") == x, c15)
            .when(c16.try_cast("double") == x, c16)
            .otherwise(c17))


def shortest_decimal(c, keep_point: bool = True, null_text: str | None = None) -> Column:
    """Shortest decimal text that reads back as the same double.

    Plain notation, no exponent. With ``keep_point`` whole values keep one
    digit after the point (``10.0``); without it they print as ``10``.
    Very large or tiny magnitudes that do not fit a 38-digit decimal fall
    back to Spark's own double-to-text cast.
    """
    x = _col(c).cast("double")
    sci = _roundtrip_digits(x)
    # the scientific text is an exact decimal; rescale it without binary error
    plain = sci.try_cast("decimal(38,18)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
    if keep_point:
        stripped = F.when(stripped.contains("."), stripped).otherwise(F.concat(stripped, F.lit(".0")))
    out = F.when(x.isNull(), F.lit(null_text)).when(F.isnan(x), F.lit("NaN"))
    out = out.when(F.abs(x) == F.lit(float("inf")),
                   F.when(x > 0, F.lit("Infinity")).otherwise(F.lit("-Infinity")))
    exact = plain.isNotNull() & (plain.try_cast("double") == x)
    java = x.cast("string")
    fast = ~java.contains("E") & (_significant_digits(java) <= 15)
    quick = java if keep_point else F.regexp_replace(java, r"\.0$", "")
    return out.when(fast, quick).when(exact, stripped).otherwise(java)


def round_half_up_text(c, decimals: int = 2) -> Column:
    """Text with exactly ``decimals`` digits after the point, rounded half
    up (away from zero) from the double's exact binary value, so 1.005
    (stored just below 1.005) gives 1.00 while 0.125 gives 0.13.

    Java's formatter rounds the shortest digit string, which is wrong only
    when that string is itself the tie ``d.dd5``; then the exact value is
    compared with the tie in integer arithmetic: x * 2**k is an integer for
    k = 52 - floor(log2 |x|), and so is the tie times 10**(decimals+1).
    """
    x = _col(c).cast("double")
    s = shortest_decimal(x, keep_point=True)
    fmt = F.format_string(f"%.{decimals}f", x)
    tie = s.rlike(rf"^-?[0-9]+\.[0-9]{{{decimals}}}5$")
    ax = F.abs(x)
    k = (F.lit(52) - F.floor(F.log2(ax))).cast("int")
    safe = tie & (k >= 0) & (k <= 62)
    scaled = F.when(safe, ax * F.pow(F.lit(2.0), k)).cast("long").cast("decimal(38,0)")
    pow2 = F.when(safe, F.call_function("shiftleft", F.lit(1).cast("long"), k)).cast("decimal(38,0)")
    tie_int = F.regexp_replace(F.regexp_replace(s, "^-", ""), r"\.", "").cast("decimal(38,0)")
    below = (scaled * F.lit(10 ** (decimals + 1)).cast("decimal(20,0)")) < (tie_int * pow2)
    truncated = s.substr(F.lit(1), F.length(s) - 1)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(safe & below, truncated).otherwise(fmt)


def _significant_digits(text: Column) -> Column:
    digits = F.regexp_replace(F.regexp_replace(text, r"[-.]", ""), r"^0+|0+$", "")
    return F.length(digits)


def with_shortest_texts(df, columns: dict, keep_point: bool = True, null_text: str | None = None):
    """Add shortest-decimal text columns (name -> source column).

    Fast path: Spark's own double-to-text (Java's ``Double.toString``) is
    used when it is in plain notation and at most 16 characters long (at
    most 15 significant digits), where it is already the shortest
    round-trip form. Other values try 15, then 16, then 17 significant
    digits, each formatted only when the previous one does not read back as
    the same double. The work is done in staged projections; each stage
    references the previous one's results more than once, so Catalyst keeps
    the stages apart instead of inlining them, and every stage stays small
    enough for code generation.
    """
    names = list(columns)
    x = {n: f"__sx{i}" for i, n in enumerate(names)}
    j = {n: f"__sx{i}_j" for i, n in enumerate(names)}
    df = df.select("*", *[_col(c).cast("double").alias(x[n]) for n, c in columns.items()])
    df = df.select("*", *[F.col(x[n]).cast("string").alias(j[n]) for n in names])
    todo = {n: f"{x[n]}_todo" for n in names}
    df = df.select("*", *[(F.col(j[n]).contains("E") | (F.length(F.col(j[n])) > 16))
                          .alias(todo[n]) for n in names])
    sci = {n: f"{x[n]}_sci" for n in names}
    df = df.withColumns({sci[n]: F.when(F.col(todo[n]), F.format_string("%.14e", F.col(x[n])))
                         for n in names})
    for digits in (16, 17):
        df = df.withColumns({todo[n]: F.col(todo[n]) & ~(F.col(sci[n]).try_cast("double") == F.col(x[n]))
                             for n in names})
        df = df.withColumns({sci[n]: F.when(F.col(todo[n]), F.format_string(f"%.{digits - 1}e", F.col(x[n])))
                             .otherwise(F.col(sci[n])) for n in names})
    plain = {n: f"{x[n]}_plain" for n in names}
    df = df.select("*", *[F.col(sci[n]).try_cast("decimal(38,18)").cast("string").alias(plain[n])
                          for n in names])
    stripped = {n: f"{x[n]}_strip" for n in names}
    df = df.select("*", *[F.regexp_replace(F.regexp_replace(F.col(plain[n]), r"0+$", ""), r"\.$", "")
                          .alias(stripped[n]) for n in names])
    outs = []
    for n in names:
        xc, pc, jc, sc = F.col(x[n]), F.col(plain[n]), F.col(j[n]), F.col(stripped[n])
        quick = jc
        if keep_point:
            sc = F.when(sc.contains("."), sc).otherwise(F.concat(sc, F.lit(".0")))
        else:
            quick = F.regexp_replace(jc, r"\.0$", "")
        exact = pc.isNotNull() & (pc.try_cast("double") == xc)
        out = (F.when(xc.isNull(), F.lit(null_text)).when(F.isnan(xc), F.lit("NaN"))
               .when(F.abs(xc) == F.lit(float("inf")),
                     F.when(xc > 0, F.lit("Infinity")).otherwise(F.lit("-Infinity")))
               .when(F.col(sci[n]).isNull(), quick)
               .when(exact, sc).otherwise(jc))
        outs.append(out.alias(n))
    temps = [*x.values(), *j.values(), *todo.values(), *sci.values(), *plain.values(), *stripped.values()]
    keep = [c for c in df.columns if c not in temps and c not in names]
    return df.select(*keep, *outs)


def compute_once(df, keep: list, exprs: list):
    """Select ``keep`` plus the aliased ``exprs``, evaluated once per row.

    Catalyst inlines a projected expression into every later filter that
    refers to it, so a validity filter over parsed fields would parse each
    field again. The expressions are produced by a generator
    (``inline`` of a one-element array of structs), which filters are not
    pushed through, so each parse runs exactly once.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def exact_sum(c) -> Column:
    """Sum of a double column as ``(exact, plain)``.

    ``exact`` adds the values as decimals, so it does not depend on row order
    or partitioning; it is null when a value is too large or too fine for a
    decimal. ``plain`` is the usual sum of doubles, which always exists.
    """
    x = _col(c).cast("double")
    d = x.cast("string").try_cast("decimal(38,18)")
    return _sums(F.when(d.cast("double") == x, d), x)


def merged_sum(c) -> Column:
    """The sum of several :func:`exact_sum` results."""
    return _sums(_col(c)["exact"], _col(c)["plain"])


def _sums(exact: Column, plain: Column) -> Column:
    return F.struct(F.when(F.count(exact) == F.count(plain), F.try_sum(exact)).alias("exact"),
                    F.sum(plain).alias("plain"))


def mean_of_sum(total, n) -> Column:
    """The mean from an :func:`exact_sum` result and the number of values."""
    return F.try_divide(F.coalesce(_col(total)["exact"].cast("double"), _col(total)["plain"]), _col(n))


def exact_mean(c) -> Column:
    """Mean of a double column over all its values, the same for any order and
    partitioning wherever an exact sum exists (see :func:`exact_sum`)."""
    return mean_of_sum(exact_sum(c), F.count(_col(c)))
