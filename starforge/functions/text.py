"""Text helpers: whole-number parsing, name normalisation and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str, kind: str = "bigint") -> Column:
    """Text trimmed of white space, as an integer when it is a whole decimal number, else null."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(kind))


def trimmed(text: Column | str) -> Column:
    """Text without the white space around it."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def decimal_number(text: Column | str, kind: str = "double") -> Column:
    """Text trimmed of white space, as a number when it is plain decimal text, else null.

    Spark's own cast also reads ``NaN``, ``Infinity`` and Java's ``12d``.
    """
    t = trimmed(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"), t.try_cast(kind))


def code_text(code: Column | str) -> Column:
    """A numeric code as whole-number text (``582.0`` gives ``"582"``)."""
    return _col(code).try_cast("bigint").cast("string")


def normalise_name(name: Column | str) -> Column:
    """Trim, lower-case (Unicode) and collapse each run of white space to one space."""
    n = F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(n, r"(?U)\s+", " "))


def title_case(text: Column | str) -> Column:
    """Title case by letters: a letter after a non-letter (or first) is upper case, others lower.

    The text is cut after every non-letter, each piece is capitalised with
    ``initcap`` and the pieces are joined again, so ``GUINEA-BISSAU`` gives
    ``Guinea-Bissau``.  Null stays null.
    """
    pieces = F.split(_col(text), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
