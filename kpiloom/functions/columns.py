"""Column expressions used across the pipeline.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cyrillic capitals that look like Latin capitals, and the Latin letters they
# are folded to, position by position: А В С Е Н К М О Р Т Х -> A B C E H K M O P T X.
CYRILLIC_LOOKALIKES = "АВСЕНКМОРТХ"
LATIN_EQUIVALENTS = "ABCEHKMOPTX"

# Over how many tasks the rows of one company are spread.
MONTH_PARTS = 8

# A well-formed company code: three ASCII capitals then five ASCII digits, the
# whole text and nothing else (\A and \z so a trailing line break does not pass).
CODE_FORM = r"\A[A-Z]{3}[0-9]{5}\z"

# A well-formed currency code: three ASCII capitals, the whole text.
ISO_CURRENCY_FORM = r"\A[A-Z]{3}\z"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_code(c: Column | str) -> Column:
    """Upper-case after removing leading and trailing spaces."""
    return F.upper(F.trim(col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes null."""
    return F.nullif(col(c), F.lit(""))


def month_start(text: Column | str) -> Column:
    """``YYYY-MM`` text to the first day of that month; null for text of another form."""
    return F.try_to_date(F.concat(col(text), F.lit("-01")), "yyyy-MM-dd")


def month_part(month: Column | str) -> Column:
    """Which of ``MONTH_PARTS`` parts a month falls into; a null month is in the first.

    Some companies send very many rows. Dealing rows to tasks by company and part
    spreads those and still keeps most rows of one company together, which
    compresses well on the way.
    """
    number = F.year(col(month)) * F.lit(12) + F.month(col(month))
    return F.coalesce(F.pmod(number, F.lit(MONTH_PARTS)), F.lit(0))


def fold_code(c: Column | str) -> Column:
    """Repair a typed code for matching: trim, upper-case, Cyrillic look-alikes to Latin."""
    return F.translate(normalise_code(c), CYRILLIC_LOOKALIKES, LATIN_EQUIVALENTS)


def is_code_form(c: Column | str) -> Column:
    """True when the text is exactly three ASCII capitals and five digits."""
    return col(c).rlike(CODE_FORM)


def flags(named: Iterable[tuple[str, Column]]) -> Column:
    """Names of the true conditions, in the given order; never holds null."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]))


def append_flags(existing: Column | str, named: Iterable[tuple[str, Column]]) -> Column:
    """``existing`` followed by the names of the true conditions."""
    return F.concat(col(existing), flags(named))


def empty_flags() -> Column:
    return F.array().cast("array<string>")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when either side is null or the denominator is 0."""
    return col(num) / F.nullif(col(den), F.lit(0))


def growth(current: Column | str, prior: Column | str) -> Column:
    """current / prior - 1 as a fraction; null when a side is null or prior is 0."""
    return ratio(current, prior) - F.lit(1.0)


def half_even_long(c: Column | str) -> Column:
    """Round half to even, then to bigint (2.5 -> 2, 3.5 -> 4); null outside its range."""
    return F.bround(col(c), 0).try_cast("bigint")


def half_even_int(c: Column | str) -> Column:
    """As ``half_even_long``, to int."""
    return F.bround(col(c), 0).try_cast("int")


def count_when(cond: Column) -> Column:
    """Number of rows where cond is true; 0 when none."""
    return F.count_if(cond).cast("bigint")


def key_text(cols: Iterable[Column | str]) -> Column:
    """Key values joined by ``|``: dates as YYYY-MM-DD and nulls as empty text."""
    return F.concat_ws("|", *[F.coalesce(col(c).cast("string"), F.lit("")) for c in cols])
