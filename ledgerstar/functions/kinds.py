"""Account kinds: stored text varies in case and accents, and sometimes carries
blanks. Classes match ignoring case and accents but not blanks, so
' consumer' belongs to no class."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.schema import BUSINESS_KINDS, CONSUMER, KIND_CLASSES

def plain_letters() -> dict[str, str]:
    """Each accented lower-case Latin letter with its plain one: Unicode writes it as that letter and combining marks."""
    letters = {"ø": "o"}
    for letter in map(chr, range(0x80, 0x2000)):
        plain = "".join(c for c in unicodedata.normalize("NFD", letter) if not unicodedata.combining(c))
        if plain != letter == letter.lower() and plain in string.ascii_lowercase and len(plain) == 1:
            letters[letter] = plain
    return letters


PLAIN_LETTERS = plain_letters()
COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def fold_text(col: Column | str) -> Column:
    """Lower case with accents removed; blanks kept."""
    # Characters without a counterpart, here the combining marks, are removed.
    return F.translate(F.lower(F.col(col) if isinstance(col, str) else col), "".join(PLAIN_LETTERS) + COMBINING_MARKS, "".join(PLAIN_LETTERS.values()))


def kind_class(col: Column | str) -> Column:
    """The kind class (lower case) the stored kind matches, else null."""
    raw, folded = F.col(col) if isinstance(col, str) else col, fold_text(col)
    # Kinds looked up for a ledger are folded already, and translating text is slow.
    return F.when(raw.isin(*KIND_CLASSES), raw).when(folded.isin(*KIND_CLASSES), folded)


def fold_kind(col: Column | str) -> Column:
    """The class name when the kind matches one, else the kind as stored."""
    raw = F.col(col) if isinstance(col, str) else col
    return F.coalesce(kind_class(raw), raw)


def is_consumer(kind_col: Column | str) -> Column:
    """True for consumer accounts; false (not null) for anything else."""
    return F.coalesce(kind_class(kind_col) == F.lit(CONSUMER), F.lit(False))


def is_business(kind_col: Column | str) -> Column:
    """True for company and freelancer accounts; false otherwise."""
    return F.coalesce(kind_class(kind_col).isin(*BUSINESS_KINDS), F.lit(False))
