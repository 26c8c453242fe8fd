"""Text helpers: Unicode-aware trimming and column-name normalisation.

Feed and sheet values arrive padded with spaces, tabs and no-break spaces. Spark's
``trim`` removes only ASCII spaces, so keys are stripped with a regular expression
over the Unicode White_Space code points instead. The same code points are rendered
for Java (Spark), RE2 (DuckDB) and Python so that every engine agrees on what a
padded name is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points (single characters and inclusive ranges):
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad..hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITE_SPACE_CODE_POINTS: tuple[tuple[int, int], ...] = (
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _braced_class(ranges: tuple[tuple[int, int], ...]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


# Character class understood by both Java regular expressions and RE2.
WHITE_SPACE_CLASS = _braced_class(WHITE_SPACE_CODE_POINTS)
# Leading or trailing white space, for regexp_replace in Spark and DuckDB.
STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# The same code points as one string, for trim and for Python's str.strip.
WHITE_SPACE_CHARS = "".join(chr(c) for lo, hi in WHITE_SPACE_CODE_POINTS for c in range(lo, hi + 1))


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; case and inner spaces stay.

    ``trim`` with an explicit character set strips any of those characters from
    both ends; it gives the same result as :data:`STRIP_PATTERN` and is several
    times faster than the regular expression, whose second alternative is retried
    at every position of the string.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE_CHARS))


def strip_text(value: str) -> str:
    """Python twin of :func:`strip_unicode`, for per-line helpers."""
    return value.strip(WHITE_SPACE_CHARS)


def normalize_column_name(name: str) -> str:
    """Header to column name: lower-case letters, digits and underscores.

    Punctuation goes, white space at the ends goes, and each white-space character
    within (tabs and no-break spaces too) becomes an underscore of its own, so
    ``GDP ($ per capita)`` gives ``gdp__per_capita``.
    """
    kept = (c for c in name.lower() if c.isalnum() or c in WHITE_SPACE_CHARS or c == "_")
    return "".join("_" if c in WHITE_SPACE_CHARS else c for c in strip_text("".join(kept)))


def normalized_names(names: list[str]) -> list[str]:
    """Normalise every header and refuse empty or colliding results."""
    out = [normalize_column_name(n) for n in names]
    empty = [src for src, dst in zip(names, out) if not dst]
    if empty:
        raise ValueError(f"headers normalise to an empty name: {empty!r}")
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ValueError(
                f"headers {seen[dst]!r} and {src!r} both normalise to {dst!r}"
            )
        seen[dst] = src
    return out
