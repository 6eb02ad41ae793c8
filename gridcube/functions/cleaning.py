"""Name cleaning.

Three forms of a name are used:

* ``match_key``: ASCII letters and digits only, lower-cased. Country names from different
  feeds are joined on it, so case, blanks and punctuation do not split an entity.
* ``hub_name``: the plant name stored in the hubs: blanks become ``_``, ``Ñ`` and the
  replacement character U+FFFD (what a Latin-1 ``Ñ`` becomes when a file is read as UTF-8)
  become ``N``, then everything is upper-cased. The replacement happens before upper-casing,
  so a lower-case ``ñ`` survives as ``Ñ``.
* ``fold_enye``: upper-case first, then ``Ñ`` and U+FFFD become ``N``; blanks are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcube.functions._util import as_col

REPLACEMENT_CHAR = "�"

# What names usually hold besides ASCII letters and digits.
USUAL_OTHERS = " -.ñÑáéíóú" + REPLACEMENT_CHAR


def match_key(c: Column | str) -> Column:
    """Delete everything but ASCII letters and digits, then lower-case. NULL stays NULL.

    A regular expression that replaces is many times slower than plain replacements, which suffice for most names. So it
    is left to texts that still hold another character after these.
    """
    plain = _replace_all(as_col(c), [(char, "") for char in USUAL_OTHERS])
    return F.lower(F.when(plain.rlike(r"^[a-zA-Z0-9]*\z"), plain).otherwise(F.regexp_replace(plain, "[^a-zA-Z0-9]", "")))


def _replace_all(c: Column, pairs: list[tuple[str, str]]) -> Column:
    # Plain substring replacement is about twice as fast as translate() on these columns; the
    # replaced characters never occur in the replacements, so the order does not matter.
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def hub_name(c: Column | str) -> Column:
    """Blank -> '_', 'Ñ' and U+FFFD -> 'N', then upper-case ('Peña 1' -> 'PEÑA_1')."""
    return F.upper(_replace_all(as_col(c), [(" ", "_"), ("Ñ", "N"), (REPLACEMENT_CHAR, "N")]))


def fold_enye(c: Column | str) -> Column:
    """Upper-case, then 'Ñ' and U+FFFD -> 'N'; blanks kept ('Peña 1' -> 'PENA 1')."""
    return _replace_all(F.upper(as_col(c)), [("Ñ", "N"), (REPLACEMENT_CHAR, "N")])
