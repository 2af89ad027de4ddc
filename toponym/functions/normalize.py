"""The name normaliser and its four steps, as native Spark column expressions.

The steps run once each, in this order, and are deliberately not idempotent:
title case runs before punctuation becomes a space, so ``SAINT-DENIS`` gives
``Saint denis`` while ``SAINT DENIS`` gives ``Saint Denis``.  Everything here
is a built-in expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 30 ASCII punctuation characters that become a space: every ASCII
# punctuation character except the square brackets, in ASCII order.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@\\^_`{|}~"

# Noise words removed (case-sensitively, anywhere in the text) after title case.
NOISE_WORDS: tuple[str, ...] = ("avenue",)

# White space collapsed by the last step: space, tab, line feed, carriage
# return, vertical tab and form feed.  No-break and other Unicode spaces stay.
WHITESPACE_RUN = "[ \\t\\n\\r\\x0B\\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first character and each one after a space.

    Only U+0020 starts a word; a capital may expand (``ß`` gives ``Ss``).
    """
    return F.initcap(_col(c))


def strip_punctuation(c: Column | str) -> Column:
    """Replace each of the 30 punctuation characters by one space."""
    return F.translate(_col(c), PUNCTUATION, " " * len(PUNCTUATION))


def remove_noise(c: Column | str, words: Sequence[str] = NOISE_WORDS) -> Column:
    """Replace every occurrence of each noise word by one space, case-sensitively."""
    out = _col(c)
    for word in words:
        out = F.replace(out, F.lit(word), F.lit(" "))
    return out


def squeeze_whitespace(c: Column | str) -> Column:
    """Collapse runs of ASCII white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def normalize_name(c: Column | str, noise_words: Sequence[str] = NOISE_WORDS) -> Column:
    """The matching form of a name: title case, punctuation, noise, white space.

    Null stays null; a name with nothing left gives the empty string.
    """
    return squeeze_whitespace(remove_noise(strip_punctuation(title_case(c)), noise_words))
