"""SQL expressions that parse numbers from strings without raising on invalid input."""

from __future__ import annotations

from tallyfold.functions.sql import literal

# Matches an optional sign, then ASCII digits with optional decimal point and exponent, or "inf" or "infinity".
# Surrounding spaces are allowed. A plain cast would also accept "NaN", "1d", "0x1p3" and tab-padded values.
NUMBER_PATTERN = r"\A *+[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?+)) *+\z"
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DIGITS_PATTERN = r"\A[0-9]{1,9}\z"
BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def is_number(text: str) -> str:
    """Check whether the string is a valid number; false for null."""
    return f"coalesce({text} RLIKE {literal(NUMBER_PATTERN)}, false)"


def is_bigint(text: str) -> str:
    """Check whether the string is an optionally signed integer that fits in 64 bits; false for null."""
    return f"if({text} RLIKE {literal(INTEGER_PATTERN)}, try_cast({text} AS bigint) IS NOT NULL, false)"


def is_boolean(text: str) -> str:
    """Check whether the string is ``true`` or ``false``, ignoring ASCII case; false for null."""
    return f"coalesce({text} RLIKE {literal(BOOLEAN_PATTERN)}, false)"


def to_number(text: str) -> str:
    """Parse the string to the nearest double, or null if it is not a valid number."""
    return (
        f"if({text} RLIKE {literal(NUMBER_PATTERN)}, try_cast({text} AS double), NULL)"
    )


def to_exact_int(number: str) -> str:
    """Cast a double to an int if it is a whole number that fits in 32 bits, otherwise null."""
    return f"if({number} = rint({number}), try_cast({number} AS int), NULL)"


def is_finite(number: str) -> str:
    """Check that the number is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"({number} IS NOT NULL AND abs(double({number})) < double('inf'))"


def nan_to_null(number: str) -> str:
    """Cast the number to a double, replacing NaN with null."""
    return f"nanvl(double({number}), NULL)"
