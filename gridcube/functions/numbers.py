"""Numbers written with a decimal comma."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcube.functions._util import as_col

# A plain decimal number once commas have become dots: optional minus, digits, then
# optionally a dot and any digits ("12." is accepted, "1.234.5" and "1e3" are not).
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]*)?\z"


def parse_decimal_comma(c: Column | str, lenient: bool = True) -> Column:
    """Every comma becomes a dot, then the text is read as a double.

    ``lenient=True`` gives NULL for anything that is not a plain decimal number ('', 's/i',
    '1.234,5'). ``lenient=False`` is a plain cast, which raises on such text under ANSI mode.
    """
    text = F.replace(as_col(c), F.lit(","), F.lit("."))
    if not lenient:
        return text.cast("double")
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))
