"""Column-expression helpers for parsing text fields.

All helpers return JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation and are pushed through the optimizer like built-ins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one base-10 integer with an optional minus sign and nothing else.
INTEGER_RE = r"^-?[0-9]+\z"
# Java regex for a plain decimal number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. No spaces, no suffixes, no words.
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(url) -> Column:
    """Host of a URL: the text after the first '://' up to the first '/', '?', '#' or ':'.

    Case is kept as written. Null when the URL has no '://' or the host is empty.
    """
    u = col_(url)
    host = F.regexp_extract(u, r"://([^/?#:]*)", 1)
    return F.when(u.contains("://") & (host != ""), host)


def strict_int(text, type_name: str = "int") -> Column:
    """A base-10 integer read from text, or null when it is not exactly one integer in range."""
    t = col_(text)
    return F.when(t.rlike(INTEGER_RE), t.try_cast(type_name))


def strict_double(text) -> Column:
    """A plain decimal number read from text, or null when the text is anything else."""
    t = col_(text)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def trim_ws(text) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` removes only spaces)."""
    return F.regexp_replace(col_(text), r"^\s+|\s+$", "")


def is_blank(text) -> Column:
    """True when the text is empty or only white space."""
    return col_(text).rlike(r"^\s*$")


def fixed_decimals(num, den, digits: int = 6) -> Column:
    """``num / den`` written with exactly ``digits`` decimals, rounded half up, from whole numbers.

    The division is done in exact integer arithmetic, so no binary floating-point
    rounding can move a value across a half-way point. Both inputs must be non-negative
    longs and ``den`` positive.
    """
    scale = 10 ** digits
    n = col_(num).cast("long")
    d = col_(den).cast("long")
    a = n * F.lit(2 * scale) + d
    b = d * F.lit(2)
    # (a - a mod b) is a multiple of b, so the decimal division below is exact.
    q = ((a - a % b).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    whole = ((q - q % F.lit(scale)).cast("decimal(38,0)") / F.lit(scale)).cast("long")
    frac = F.lpad((q % F.lit(scale)).cast("string"), digits, "0")
    return F.concat(whole.cast("string"), F.lit("."), frac)
