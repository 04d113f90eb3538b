"""Column expressions for the eight-letter rating scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating scale from best to worst; a letter's code is its position (AAA = 1 .. D = 8), D is default.
SCALE = ["AAA", "AA", "A", "BBB", "BB", "B", "C", "D"]
DEFAULT_RATING = "D"


def scale_array() -> Column:
    return F.array(*[F.lit(r) for r in SCALE])


def normalize_rating(raw: Column) -> Column:
    """Exactly one digit 1..8 becomes its letter; any other text passes through unchanged."""
    digit_to_letter = F.create_map(*[x for i, r in enumerate(SCALE) for x in (F.lit(str(i + 1)), F.lit(r))])
    return F.coalesce(F.try_element_at(digit_to_letter, raw), raw)


def rating_code(rating: Column) -> Column:
    """Scale position 1..8 of a letter; null for null or off-scale text."""
    pos = F.array_position(scale_array(), rating).cast("int")
    return F.when(pos > 0, pos)


def code_to_rating(code: Column) -> Column:
    """Letter of an on-scale numeric code 1..8; null otherwise."""
    return F.when(code.between(1, len(SCALE)), F.element_at(scale_array(), code.cast("int")))


def on_scale_code(code: Column) -> Column:
    """The code when it lies on the scale, else null."""
    return F.when(code.between(1, len(SCALE)), code)
