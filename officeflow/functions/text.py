"""Text handling: the entry form's strip, ASCII-only case folding and pattern search."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters an entry field is stripped of: Unicode White_Space plus the
# information separators U+001C..U+001F (the set Python's str.strip() removes).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; NULL stays NULL.

    A character-set trim (``btrim``) rather than a regular expression: it is
    cheap enough to evaluate more than once when Catalyst inlines it into a
    pushed-down filter.
    """
    return F.btrim(_as_col(col), F.lit(WHITE_SPACE))


def strip_text(text: str | None) -> str:
    """The same strip for a parameter given on the driver; None becomes ''."""
    return (text or "").strip()


def ascii_lower(col: Column | str) -> Column:
    """Lower-case A-Z only; every other character, Cyrillic included, is kept."""
    return F.translate(_as_col(col), _UPPER, _LOWER)


def ascii_lower_text(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def contains_term(col: Column | str, term: str | None) -> Column | None:
    """Predicate: the value contains ``term`` under the register's pattern rules.

    The term is stripped; an empty term gives ``None`` (no filter).  In the term
    ``%`` matches any run of characters and ``_`` exactly one; every other
    character, backslash included, matches itself.  A-Z compare without case,
    all other characters exactly.  NULL values never match.
    """
    stripped = strip_text(term)
    if not stripped:
        return None
    pattern = "%" + ascii_lower_text(stripped).replace("\\", "\\\\") + "%"
    return ascii_lower(col).like(pattern)


def text_or_none(col: Column | str) -> Column:
    """A value as the reports print it: the text itself, or ``None`` for NULL."""
    return F.coalesce(_as_col(col).cast("string"), F.lit("None"))


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# Characters that no composition changes: up to U+02FF, and Greek and Cyrillic letters
# without the few that NFC replaces.
_COMPOSED = r"^[\x{0}-\x{2FF}\x{370}-\x{373}\x{375}-\x{37D}\x{37F}-\x{386}\x{388}-\x{482}\x{48A}-\x{58F}]*\z"


def make_composer():
    """A function for executors that puts texts in Unicode NFC, each distinct one once a batch."""
    def compose(texts: pd.Series) -> pd.Series:
        import unicodedata

        found = {t: unicodedata.normalize("NFC", t) for t in texts.dropna().unique()}
        return texts.map(found, na_action="ignore").astype(object).where(texts.notna(), None)

    return F.pandas_udf(compose, "string")


def one_line(col: Column | str) -> Column:
    """Text in Unicode NFC with each run of white space as one space, and none at the ends."""
    text = _as_col(col)
    # Python sees only the texts that may change.
    composed = F.coalesce(make_composer()(F.when(~text.rlike(_COMPOSED), text)), text)
    return F.btrim(F.regexp_replace(composed, f"[{WHITE_SPACE}]+", " "))
