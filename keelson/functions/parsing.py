"""Lenient parsing and normalisation of raw text columns.

The raw exports keep dates, money and quantities as text. These helpers read
them the same way in every job:

* order timestamps: ``yyyy-MM-dd`` optionally followed by a space or ``T`` and
  ``HH:mm:ss``; anything else (other layouts, impossible dates, junk) is null;
* decimal text: an optional sign, digits and an optional fractional part after
  a point; ``1,5``, ``NaN``, ``x`` and empty text are null;
* names: outer white space removed and case folded, so that ``" Foo\\t"`` and
  ``"FOO"`` match while inner spaces and accents still matter.

All of them are plain Catalyst expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order timestamp text, after outer white space is removed.
ORDER_TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$"

# Accepted decimal text: sign, digits, optional point and fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"

# Portuguese weekday names for ISO weekdays 1 (Monday) to 7 (Sunday).
WEEKDAY_NAMES_PT = (
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
    "Domingo",
)

# White space removed from both ends of text: ASCII white space and the
# Unicode space separators (the characters Java's ``(?U)\s`` matches).
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def casefold_key(c: Column | str) -> Column:
    """Outer white space removed and case folded (``lower(upper(x))``).

    Upper-casing first folds characters such as ``ß`` to ``ss``, which plain
    lower-casing leaves alone.
    """
    return F.lower(F.upper(strip_ws(c)))


def lower_key(c: Column | str) -> Column:
    """Outer white space removed and lower-cased."""
    return F.lower(strip_ws(c))


def parse_order_timestamp(c: Column | str) -> Column:
    """Read order timestamp text as ``timestamp_ntz``; null when unreadable.

    A bare date reads as midnight. Impossible dates such as
    ``0000-00-00 00:00:00`` or ``2023-02-30`` are null, never an error.
    """
    s = strip_ws(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    has_time = F.length(s) == 19

    def clock(pos: int) -> Column:
        return F.when(has_time, part(pos, 2)).otherwise(F.lit(0))

    # The pattern fixes every field's position, so one match validates the
    # layout and plain substrings extract the fields.
    return F.when(
        s.rlike(ORDER_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4),
            part(6, 2),
            part(9, 2),
            clock(12),
            clock(15),
            clock(18).cast("decimal(8,6)"),
        ),
    )


def parse_decimal_text(c: Column | str, precision: int = 18, scale: int = 3) -> Column:
    """Read decimal text with a point as ``decimal(precision, scale)``.

    Null when the trimmed text is not a plain decimal number or does not fit.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_TEXT_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def normalize_channel(c: Column | str) -> Column:
    """Sales channel trimmed and lower-cased; null becomes ``unknown``."""
    return F.coalesce(lower_key(c), F.lit("unknown"))


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday number: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def weekday_name(weekday_number: Column | str) -> Column:
    """Portuguese name of an ISO weekday number."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_PT])
    return F.element_at(names, _col(weekday_number))
