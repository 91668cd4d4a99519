"""Column expressions for splitting texts into words and lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ASCII white space that separates words: space, tab, line ends, \v, \f.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged.

    ``lower`` would also change letters such as É, so it serves only texts
    that are plain ASCII, where it is the faster of the two.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The words of ``text``, in order: its runs of characters other than
    ASCII white space.  A null or blank text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.filter(F.split(inner, BLANK_RUN), lambda w: w != "")


def lines(text: Column) -> Column:
    """``text`` split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def once(*columns: Column) -> Column:
    """``columns`` for a select, worked out once per row.

    The optimizer copies a column's expression to wherever it is used, which
    repeats costly ones.  It does not copy what a generator gives.
    """
    return F.inline(F.array(F.struct(*columns)))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def numbered(docs: DataFrame, *names: str) -> tuple[DataFrame, ...]:
    """``docs`` with its columns named by number, so that none has a name that
    a step gives to a column of its own, and the new names of ``names``."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))]), *[f"c{docs.columns.index(n)}" for n in names]
