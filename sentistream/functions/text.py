"""Text cleaning expressions.

The cleaning chain follows the trainers' recipe, in this order:

1. pad with one space on each side and turn every code point that is not a
   letter (category L), number (category N) or underscore into a space;
2. drop an ASCII letter standing alone between white space;
3. drop a caret, an ASCII letter and white space (never matches after 1);
4. collapse white space runs to one space;
5. drop a leading ``b`` and white space (never matches on padded text);
6. lower-case with full Unicode rules;
7. split into words on white space, with no empty words.

All steps are JVM-side ``regexp_replace`` / ``lower`` / ``regexp_extract_all``
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII controls 9-13 and
# 28-31, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.
WHITESPACE = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WS = "[" + WHITESPACE + "]"
NOT_WS = "[^" + WHITESPACE + "]"
# Characters that render as nothing and so make a text look blank:
# zero-width space, non-joiner, joiner, word joiner and byte-order mark.
INVISIBLE = r"\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}"
BLANK_TEXT = "^[" + WHITESPACE + INVISIBLE + "]*$"

WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
# Feature tokens: runs of two or more word characters.
TOKEN = WORD_CHAR + "{2,}"


def as_text(c: Column) -> Column:
    """A null text counts as empty text."""
    return F.coalesce(c, F.lit(""))


def strip_nonword(c: Column) -> Column:
    """Pad with one space each side; every non-word code point becomes a space."""
    padded = F.concat(F.lit(" "), as_text(c), F.lit(" "))
    return F.regexp_replace(padded, NON_WORD_CHAR, " ")


def drop_single_letters(c: Column) -> Column:
    """Replace each non-overlapping ``ws+ [a-zA-Z] ws+`` by one space."""
    return F.regexp_replace(c, WS + "+[a-zA-Z]" + WS + "+", " ")


def drop_caret_letter(c: Column) -> Column:
    """Replace each ``^``, ASCII letter and white-space run by one space."""
    return F.regexp_replace(c, r"\^[a-zA-Z]" + WS + "+", " ")


def squeeze_whitespace(c: Column) -> Column:
    """Collapse each maximal white-space run into one space."""
    return F.regexp_replace(c, WS + "+", " ")


def drop_bytes_prefix(c: Column) -> Column:
    """Drop a lower-case ``b`` and the white-space run after it at the very start."""
    return F.regexp_replace(c, "^b" + WS + "+", "")


def lowercase(c: Column) -> Column:
    """Full, locale-independent Unicode lower-casing (final sigma, dotted I)."""
    return F.lower(c)


def split_words(c: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; never null."""
    return F.regexp_extract_all(as_text(c), F.lit(NOT_WS + "+"), F.lit(0))


def cleaned(c: Column) -> Column:
    """Steps 1 to 6 of the chain (the two steps that never match are skipped)."""
    return lowercase(squeeze_whitespace(drop_single_letters(strip_nonword(c))))


def words(c: Column) -> Column:
    """The words of a raw text after cleaning."""
    return split_words(cleaned(c))


def feature_words(c: Column) -> Column:
    """Words for feature extraction: the same tokens as ``words`` gives, computed faster.

    Runs of non-word characters become one space and the single-letter and
    squeeze steps are skipped: they only remove one-character words, whose
    lemmas are at most one character and so never become feature tokens.
    """
    spaced = F.regexp_replace(as_text(c), NON_WORD_CHAR + "+", " ")
    return F.regexp_extract_all(F.lower(spaced), F.lit(NOT_WS + "+"), F.lit(0))


def token_runs(c: Column) -> Column:
    """Runs of two or more letters, numbers or underscores, in order."""
    return F.regexp_extract_all(as_text(c), F.lit(TOKEN), F.lit(0))


def is_blank(c: Column) -> Column:
    """True for null text or text of only white space and invisible spaces."""
    return c.isNull() | c.rlike(BLANK_TEXT)
