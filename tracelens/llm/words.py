"""Lower-case words of a text as Spark expressions.

A word is a run of ASCII letters, digits and characters beyond ASCII. Only A to Z
are lower-cased, so that the words of every language keep their own characters.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = "".join(chr(i) for i in range(128) if chr(i) not in string.ascii_letters + string.digits)


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    plain = F.translate(
        F.coalesce(text, F.lit("")),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return F.array_remove(F.split(plain, " +"), "")
