"""Text helpers: record splitting, trimming and strict numeric reads.

Helpers return Spark SQL expression text for ``selectExpr``/``F.expr``:
a whole rule becomes one expression built in one call, and stays inside
whole-stage codegen.
"""

from __future__ import annotations

# Characters removed from both ends of a field: every code point from
# U+0000 to U+0020 (controls, tab, CR, LF and space).  U+00A0, U+3000 and
# U+FEFF are not in the set and are kept.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# An integer is an optional sign and ASCII digits.  ``\z`` is the very end of
# the text; ``$`` would let a line separator follow.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal is an optional sign, digits with at most one point, and an
# optional exponent.  NaN and Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def sql_str(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + "".join(f"\\u{ord(ch):04x}" if ord(ch) < 0x20 or ch in "'\\" else ch for ch in text) + "'"


# A field separator with the trimmed characters around it.
TRIMMED_SEPARATOR = "[\u0000- ]*,[\u0000- ]*"


def split_record(value: str, sep: str = ",") -> str:
    """Split a line at every separator after dropping all trailing separators.

    Quotes and escapes mean nothing, so ``'a,,b,,'`` has three fields.
    """
    return f"split(rtrim({sql_str(sep)}, {value}), {sql_str(sep)}, -1)"


def split_trimmed_record(value: str) -> str:
    """Split a line into fields already trimmed of U+0000..U+0020.

    Equal to trimming each field of :func:`split_record`: trailing commas
    go first, then the line's own ends are trimmed, and every separator
    takes the trimmed characters around it.
    """
    return f"split({ctl_trim(f'rtrim({sql_str(chr(44))}, {value})')}, {sql_str(TRIMMED_SEPARATOR)}, -1)"


def ctl_trim(x: str) -> str:
    """Trim characters U+0000..U+0020 from both ends."""
    return f"trim(BOTH {sql_str(TRIM_CHARS)} FROM {x})"


def to_int(x: str) -> str:
    """32-bit integer value of a strict integer text, else NULL."""
    return f"try_cast(regexp_extract({x}, {sql_str(INT_PATTERN)}, 0) AS INT)"


def to_double(x: str) -> str:
    """Double value of a strict decimal text, else NULL; may be infinite."""
    return f"try_cast(regexp_extract({x}, {sql_str(DECIMAL_PATTERN)}, 0) AS DOUBLE)"


def finite(d: str) -> str:
    """``d`` when it is a finite double, else NULL."""
    return f"CASE WHEN abs({d}) < double('inf') THEN {d} END"
