"""Column expressions that clean delivered text fields.

Every rule is a built-in Spark expression, so cleaning runs inside whole-stage
code generation with no Python in the hot path.  All conversions use
``try_cast`` behind a syntax check, so they are safe under ANSI mode.

Rules by field group:

* Event texts (country, location, cause_code): Unicode white space stripped
  from both ends and lower-cased; blank gives ''.
* Event numbers (date parts and coordinates): lenient.  After stripping and
  removing underscores between digits, a decimal number in the usual float
  grammar gives its value (date parts truncated toward zero); anything else
  gives 0.  nan and infinity are errors, and so is a date part beyond 32 bits.
* Measures: blank or the word null (any case) give null; a plain decimal
  number gives its value (integer columns truncated toward zero); anything
  else is an error.
* Descriptions: kept exactly as written; blank gives ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) plus the four separator
# controls U+001C..U+001F, which Python's str.strip also removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_SPACE_RUN = "[" + "".join(f"\\u{ord(ch):04x}" for ch in WHITE_SPACE) + "]+"
_EDGE_SPACE = f"^{_SPACE_RUN}|{_SPACE_RUN}$"
# Characters a decimal number in float grammar is written with.  Over this
# alphabet Spark's string-to-double conversion accepts exactly the strings of
# the grammar [+-](digits[.digits*] | .digits)[(e|E)[+-]digits].
_NUMBER_CHARS = r"^[0-9+\-.eE]++\z"
_PLAIN_NUMBER = r"^-?[0-9]++(?:\.[0-9]*+)?\z"
# Spellings of not-a-number and infinity, after lower-casing.
NON_FINITE_WORDS = ["nan", "+nan", "-nan", "inf", "+inf", "-inf", "infinity", "+infinity", "-infinity"]
_DIGIT_UNDERSCORE = r"(?<=[0-9])_(?=[0-9])"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _edge_is_space(c: Column) -> Column:
    first = F.substring(c, 1, 1)
    last = F.substring(c, -1, 1)
    spaces = F.lit(WHITE_SPACE)
    return (F.length(c) > 0) & ((F.instr(spaces, first) > 0) | (F.instr(spaces, last) > 0))


def strip_space(c: Column) -> Column:
    """Remove Unicode white space from both ends.

    The regular expression only runs for values that start or end with white
    space; every other value is returned as it is.
    """
    return F.when(_edge_is_space(c), F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def nullable_token(c: Column) -> Column:
    """Stripped and lower-cased, or null when that leaves nothing."""
    t = F.lower(strip_space(c))
    return F.when(t != "", t)


def description(c: Column) -> Column:
    """Kept exactly as written; missing gives ''."""
    return F.coalesce(c, F.lit(""))


def drop_digit_underscores(t: Column) -> Column:
    """Remove underscores that sit between two digits, as Python's float() allows."""
    return F.when(F.instr(t, "_") > 0, F.regexp_replace(t, _DIGIT_UNDERSCORE, "")).otherwise(t)


def decimal_value(t: Column) -> Column:
    """The value of ``t`` when it is a decimal number in float grammar, else null."""
    return F.when((t != "") & t.rlike(_NUMBER_CHARS), t.try_cast("double"))


def lenient_value(t: Column) -> Column:
    """Lenient float of a stripped, underscore-free token: its value, NaN for
    nan or infinity words, 0.0 for anything else."""
    words = F.when(F.lower(t).isin(NON_FINITE_WORDS), F.lit(float("nan")))
    return F.coalesce(decimal_value(t), words, F.lit(0.0))


def lenient_number(c: Column) -> Column:
    """Lenient float of a field as delivered.

    Only fields that aren't plainly written numbers go through all steps.
    """
    steps = F.array(c)
    for step in (strip_space, drop_digit_underscores, lenient_value):
        steps = F.transform(steps, step)
    plain = F.when(c == "", F.lit(0.0)).when(c.rlike(_PLAIN_NUMBER), c.try_cast("double"))
    return plain.otherwise(F.get(steps, F.lit(0)))


def event_text(c: Column) -> Column:
    """Stripped and lower-cased; missing gives ''."""
    return F.coalesce(F.lower(strip_space(c)), F.lit(""))


def in_int_range(v: Column) -> Column:
    # Truncation toward zero stays in 32 bits exactly when -2^31 - 1 < v < 2^31.
    return (v > F.lit(INT_MIN - 1.0)) & (v < F.lit(INT_MAX + 1.0))


def is_non_finite(v: Column) -> Column:
    return F.isnan(v) | (F.abs(v) == F.lit(float("inf")))


def measure_is_null(c: Column) -> Column:
    return (c == "") | (F.lower(c) == "null")
