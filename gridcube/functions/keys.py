"""Hash keys. All digests are lower-case hex over the UTF-8 bytes of the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcube.functions._util import as_col

HOUR_TEXT = "yyyy-MM-dd HH:mm:ss"


def sha1_key(*cols: Column | str, sep: str = "|") -> Column:
    """SHA-1 of the columns joined by ``sep``; NULLs are skipped, nothing is escaped."""
    return F.sha1(F.concat_ws(sep, *[as_col(c) for c in cols]))


def sha256_hex(c: Column | str) -> Column:
    """SHA-256 of one text column; NULL stays NULL."""
    return F.sha2(as_col(c), 256)


def link_key(coordinated: Column | str, real: Column | str, reductions: Column | str) -> Column:
    """SHA-256 of the non-NULL names in the order coordinated, real, reductions, joined by '||'."""
    return F.sha2(F.concat_ws("||", as_col(coordinated), as_col(real), as_col(reductions)), 256)


def measure_key(*names: Column | str) -> Column:
    """SHA-256 of the names concatenated with no separator, NULL counting as empty."""
    return F.sha2(F.concat_ws("", *[as_col(n) for n in names]), 256)


def row_diff_key(names: list[Column | str], ts: Column | str) -> Column:
    """SHA-256 of the concatenated names followed by the hour as text; NULL when the hour is NULL."""
    text = F.concat(F.concat_ws("", *[as_col(n) for n in names]), F.date_format(as_col(ts), HOUR_TEXT))
    return F.sha2(text, 256)
