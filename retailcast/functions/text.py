"""Word splitting of shop and category names, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE_CLASS = (r"\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")
# A word is a maximal run of characters that are not Unicode whitespace.
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def words(c: Column | str) -> Column:
    """Array of the words of a string; empty for an empty string, null for null."""
    return F.regexp_extract_all(F.col(c) if isinstance(c, str) else c, F.lit(WORD_PATTERN), 0)


def first_token(c: Column | str) -> Column:
    """First word, or null if there is none."""
    return F.get(words(c), 0)


def second_token(c: Column | str) -> Column:
    """Second word, or null if there are fewer than two."""
    return F.get(words(c), 1)


def subtype_token(c: Column | str) -> Column:
    """Second word if there is one, else the first."""
    return F.coalesce(second_token(c), first_token(c))


def correct_values(c: Column | str, corrections: tuple[tuple[str, str], ...]) -> Column:
    """Replace exact values (wrong, right); everything else is kept."""
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for wrong, right in corrections:
        out = F.when(col == wrong, right) if out is None else out.when(col == wrong, right)
    return col if out is None else out.otherwise(col)
