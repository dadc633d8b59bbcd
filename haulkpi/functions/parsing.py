"""Parse strings into numbers, timestamps and dates. Invalid input becomes null.

Spark's casts are too lenient (``12d`` as a number, ``2024-03`` or ``10:30:00`` as a timestamp),
so input is validated against a regex before each cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: a plain decimal, and the components of an ISO 8601 timestamp.
_DECIMAL = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def parse_double(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent."""
    number = F.when(_matches_pattern(text, _DECIMAL), text).try_cast("double")
    # Infinity minus itself is NaN. Unlike a comparison, this lets Spark parse the text only once.
    return F.nanvl(number - (number - number), F.lit(None))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp. The zone defaults to UTC; offsets go up to 18 hours."""
    with_zone = (
        F.when(_matches_pattern(text, _DATE + _CLOCK + _ZONE), text)
        .when(
            _matches_pattern(text, _DATE + _CLOCK), F.concat(F.trim(text), F.lit("Z"))
        )
        .when(
            _matches_pattern(text, _DATE), F.concat(F.trim(text), F.lit("T00:00:00Z"))
        )
    )
    return with_zone.try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 date or timestamp, without time zone conversion."""
    return F.when(parse_timestamp(text).isNotNull(), text).try_cast("date")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *+\z")
