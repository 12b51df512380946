"""Money and lenient / strict integer readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, spaces around.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def kopecks_to_rubles(kopecks: Column, precision: int = 10, scale: int = 3) -> Column:
    """Exact kopecks / 100 as ``decimal(precision, scale)``; overflow fails the job."""
    return (kopecks.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({precision},{scale})")


def lenient_int(text: Column) -> Column:
    """Text read as a decimal number and truncated toward zero; junk, '' and NULL give 0.

    A number beyond the range of int fails the job.
    """
    number = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return F.coalesce(number.cast("int"), F.lit(0))


def strict_int(text: Column, type_name: str, what: str) -> Column:
    """Integer text (sign and digits only) cast to ``type_name``; all else, NULL too, fails."""
    return F.when(text.rlike(INTEGER_TEXT), text.cast("decimal(38,0)").cast(type_name)).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not integer text: "), F.coalesce(text, F.lit("NULL")))))
