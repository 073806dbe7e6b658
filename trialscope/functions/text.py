"""Text, key and rounding expressions.

Registry text carries no-break, ideographic and other Unicode spaces, while
Spark's ``trim`` removes only ASCII spaces and Java's ``\\s`` is ASCII-only.
Everything that trims or splits on white space therefore uses ``WS_CLASS``,
the set of characters Python's ``str.isspace`` accepts, written with
``\\x{...}`` escapes that both Java regex and RE2 understand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip removes it.
WS_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def as_text(c: Column | str) -> Column:
    """NULL as the empty string, so predicates never drop a row on NULL."""
    return F.coalesce(_col(c), F.lit(""))


# The same characters as a plain string, for trimming without a regular expression.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004"
            "\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def ustrip(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c: Column | str) -> Column:
    """Strip and turn every inner run of white space into one space."""
    return F.regexp_replace(ustrip(c), f"{WS_CLASS}+", " ")


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty once stripped."""
    return F.coalesce(ustrip(c) == "", F.lit(True))


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike("^[0-9]+$"), F.lit(False))


def sn_as_int(c: Column | str) -> Column:
    """Trimmed all-digit key as a long; NULL for any other key."""
    t = ustrip(c)
    return F.when(all_digits(t), t.try_cast("bigint"))


def round_exact_1(c: Column) -> Column:
    """Round a double to one decimal as the exact binary value rounds.

    ``format_number`` rounds the double's exact binary expansion half-even,
    which is what Python's ``round(x, 1)`` does; plain ``round``/``bround``
    first widen to a decimal and disagree on stored halves. Valid for
    magnitudes under 1,000 (no grouping separators), which scores respect.
    """
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.regexp_replace(F.format_number(c, 1), ",", "").cast("double")
    )


def round_half_even_scaled(c: Column, decimals: int = 1) -> Column:
    """Scale, round to integer with halves to even, scale back (pandas ``round``)."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def contains_any(text: Column, words: list[str]) -> Column:
    """True when ``text`` contains any of ``words`` (plain substrings, case as given).

    One regular expression with the words as quoted alternatives, so the
    text expression is evaluated once however many words there are.
    """
    if not words:
        return F.lit(False)
    pattern = "|".join(r"\Q" + w + r"\E" for w in words)
    return F.coalesce(text.rlike(pattern), F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
