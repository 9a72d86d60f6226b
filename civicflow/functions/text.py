"""Text standardisation: whitespace stripping, title case, placeholders."""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts in title case, besides spaces:
# every whitespace character and the punctuation  [ ] ( ) { } / | \ < > ! ?
# @ " ^ # $ & ~ _ , . : ; * % + -.  An apostrophe or = does not start a word.
WORD_BREAK = r'(?U)([\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-]|[\s&&[^ ]])'

# A word break with a letter after it before the next space, as in HEAT/HOT.
# Digits and '=` are neither; the first set leaves out letters up to U+167F,
# where no white space lies, and the last one takes all beyond ASCII as letters.
_NEITHER = "'=`0123456789"
INNER_BREAK = (f"[^ {_NEITHER}{ascii_letters}\\u00c0-\\u167f][{_NEITHER}]*+"
               f"[^ {_NEITHER}\\x00-\\x1f!-/:-@\\[-_{{-\\x7f]")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing whitespace, any Unicode whitespace included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def is_blank(c) -> Column:
    """True for empty or whitespace-only text, NULL for NULL."""
    return _col(c).rlike(r"(?U)^\s*\z")


def title_case(c) -> Column:
    """Lower-case every letter, then upper-case the first letter of each word.

    ``initcap`` only breaks words at spaces, so a space is put after every
    other word break first and taken away again afterwards.  Each inserted
    space directly follows its break character, so removing one space after
    each break restores the original spacing exactly.  Most text has no
    letter right after such a break and needs ``initcap`` alone.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, WORD_BREAK, "$1 ")
    return F.when(c.rlike(INNER_BREAK), F.regexp_replace(F.initcap(spaced), WORD_BREAK + " ", "$1")).otherwise(F.initcap(c))


def fill_missing(c, placeholder: str) -> Column:
    """Title case, and the title-cased placeholder for NULL (the filled-text rule).

    The placeholder is a constant that way, worked out once and not for every row.
    """
    return F.coalesce(title_case(c), title_case(F.lit(placeholder)))
