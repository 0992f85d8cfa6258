"""Validate and decode the record wire format: ``0x`` and nine big-endian words of 64 hex digits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerbook.schemas import RECORD_SCHEMA, SOURCE_BITS, VALUE_COLUMNS

PREFIX = "0x"
WORD_DIGITS = 64
PAYLOAD_LENGTH = len(PREFIX) + WORD_DIGITS * len(VALUE_COLUMNS)
FIELD_BITS = {"dproc": 160, **SOURCE_BITS}

_HEX_DIGIT = r"\p{XDigit}"


def payload_error(payload: Column) -> Column:
    """Return a payload's validation error, or null if valid. Valid payloads cost one regex match."""
    body_pattern = "".join(_word_pattern(FIELD_BITS[name]) for name in VALUE_COLUMNS)
    error = (
        F.when(
            payload.rlike(rf"\A{PREFIX}{body_pattern}\z"), F.lit(None).cast("string")
        )
        .when(payload.isNull(), "no payload")
        .when(~payload.startswith(PREFIX), f"does not start with {PREFIX}")
        .when(
            F.length(payload) != PAYLOAD_LENGTH,
            f"is not {PAYLOAD_LENGTH} characters long",
        )
        .when(
            ~payload.rlike(rf"\A{PREFIX}{_HEX_DIGIT}*\z"),
            "holds a character that is not hex",
        )
    )
    for name in VALUE_COLUMNS:
        in_range = _extract_trailing_digits(payload, name, WORD_DIGITS).rlike(
            _word_pattern(FIELD_BITS[name])
        )
        error = error.when(~in_range, f"{name} does not fit {FIELD_BITS[name]} bits")
    return error


def payload_field(payload: Column, name: str) -> Column:
    """Decode one field from a valid payload (one for which `payload_error` is null)."""
    digits = _extract_trailing_digits(payload, name, -(-FIELD_BITS[name] // 4))
    if name == "dproc":
        return F.concat(F.lit(PREFIX), F.lower(digits))
    return F.conv(digits, 16, 10).cast(RECORD_SCHEMA[name].dataType)


def _extract_trailing_digits(payload: Column, name: str, num_digits: int) -> Column:
    """Extract the last ``num_digits`` hex digits of a field's word.

    Slicing as binary takes constant time, whereas a string would be scanned from the start.
    """
    word_end = len(PREFIX) + WORD_DIGITS * (VALUE_COLUMNS.index(name) + 1)
    return F.substring(
        payload.cast("binary"), word_end - num_digits + 1, num_digits
    ).cast("string")


def _word_pattern(bits: int) -> str:
    """Build a regex that matches hex words with a value below ``2 ** bits``."""
    full_digits, remaining_bits = divmod(bits, 4)
    padding = WORD_DIGITS - full_digits - 1
    return f"{'0' * padding}[0-{2**remaining_bits - 1}]{_HEX_DIGIT}{{{full_digits}}}"
