"""Person-name keys used for blocking and matching authors across sources.

Every function here returns a Column built from Spark's own string functions,
so the work stays inside whole-stage code generation on the executors.

``clean_name`` lower-cases a name, removes accents, deletes punctuation, folds a
few special letters and trims it.  ``norm_name`` additionally drops spaces and
``short_name`` keeps the first character and the last token ("C. E. Pankhurst"
gives ``cepankhurst`` and ``cpankhurst``).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation removed from names before they are compared.
DELETED_CHARACTERS = "<>:´,’./'\";(){}!@#$%^&+‐–*\\-"

# Letters that do not decompose but are folded to plain Latin spellings.
LETTER_FOLDS = (("ß", "ss"), ("ð", "d"), ("æ", "ae"), ("ø", "o"), ("þ", "th"), ("œ", "oe"), ("ƒ", "f"))

# Letters with a stroke that canonical decomposition leaves alone but that are
# treated as accented letters.
EXTRA_ACCENT_FOLDS = (("ł", "l"), ("Ł", "L"))


def _accent_table() -> tuple[str, str, str]:
    """Build the accent-removal table from the Unicode decomposition rule.

    Returns (mapped, bases, dropped): each character of ``mapped`` becomes the
    character at the same place in ``bases``; characters in ``dropped``
    (combining marks) are removed.
    """
    mapped, bases, dropped = [], [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            dropped.append(ch)
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            if base in DELETED_CHARACTERS:
                dropped.append(ch)
            else:
                mapped.append(ch)
                bases.append(base)
    for ch, base in EXTRA_ACCENT_FOLDS:
        mapped.append(ch)
        bases.append(base)
    return "".join(mapped), "".join(bases), "".join(dropped)


_MAPPED, _BASES, _DROPPED = _accent_table()


def strip_accents(col: Column) -> Column:
    """Replace each accented letter by its base letter and drop combining marks."""
    return F.translate(col, _MAPPED + _DROPPED, _BASES)


def _fold_letters(col: Column) -> Column:
    for letter, spelling in LETTER_FOLDS:
        col = F.replace(col, F.lit(letter), F.lit(spelling))
    return col


def clean_name(col: Column | str) -> Column:
    """Lower-case, accent-free, punctuation-free, trimmed form of a name (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    lowered = strip_accents(F.lower(c))
    without_punct = F.translate(lowered, DELETED_CHARACTERS, "")
    return F.regexp_replace(_fold_letters(without_punct), r"^\s+|\s+$", "")


def norm_name_of_clean(clean: Column) -> Column:
    return F.regexp_replace(clean, r"\s", "")


def short_name_of_clean(clean: Column) -> Column:
    """First character plus last space-separated token; one token is kept as is."""
    last_token = F.element_at(F.split(clean, " ", -1), -1)
    return F.when(F.instr(clean, " ") > 0, F.concat(F.substring(clean, 1, 1), last_token)).otherwise(clean)


def norm_name(col: Column | str) -> Column:
    return norm_name_of_clean(clean_name(col))


def short_name(col: Column | str) -> Column:
    return short_name_of_clean(clean_name(col))


def with_name_keys(df, name_col: str, norm: str = "norm_name", short: str = "short_name"):
    """Add norm and short name keys for ``name_col``, computing the cleaned form once."""
    tmp = "__clean_name"
    return (
        df.withColumn(tmp, clean_name(name_col))
        .withColumn(norm, norm_name_of_clean(F.col(tmp)))
        .withColumn(short, short_name_of_clean(F.col(tmp)))
        .drop(tmp)
    )


def full_name(first: Column | str, last: Column | str) -> Column:
    """Space-joined given and family name; missing parts are skipped."""
    f = F.col(first) if isinstance(first, str) else first
    last_col = F.col(last) if isinstance(last, str) else last
    return F.concat_ws(" ", f, last_col)
