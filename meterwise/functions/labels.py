"""Label normalisation.

Staging trims spaces and title-cases each space-separated word ('SME' becomes 'Sme');
other characters, such as a no-break space, are kept. Comparisons of codes such as
charge and event types trim spaces and ignore case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def staged(c: str | Column) -> Column:
    """Trim spaces, then upper-case the first letter of each word and lower-case the rest."""
    return F.initcap(F.trim(_col(c)))


def code(c: str | Column) -> Column:
    """A code compared ignoring surrounding spaces and case."""
    return F.upper(F.trim(_col(c)))


def is_code(c: str | Column, value: str) -> Column:
    """True when ``c`` equals ``value`` after trimming spaces and ignoring case."""
    return code(c) == F.lit(value.upper())


def first_upper(c: str | Column) -> Column:
    """First character upper case, the rest lower case."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))
