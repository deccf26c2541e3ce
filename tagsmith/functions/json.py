"""Reading JSON messages: validity tests and lenient leaf coercion.

Messages are parsed once with ``from_json`` against a schema whose leaves are
all STRING. A JSON number then arrives as its text and a JSON string as its
value, so ``as_integer`` accepts both ``7`` and ``"7"`` as the integer 7, the
way the shop's producers send ids.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json(value: Column) -> Column:
    """True when the whole text is one JSON value. An object may repeat a key.

    Spark's JSON readers stop at the end of the first value; as the only
    element of an array, it must have nothing after it.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when the whole text is a JSON object (``{}`` included).

    False for null, empty or blank text, malformed JSON, text after the
    object, arrays and scalars.
    """
    return is_json(value) & F.json_object_keys(value).isNotNull()


def reject_reason(value: Column, required: tuple[str, Column] | None = None) -> Column:
    """Why a message is set aside, or null when it is kept.

    Reasons, first that applies: ``null``, ``blank`` (empty or white space),
    ``malformed`` (not JSON), ``not_object`` (an array or a scalar), then the
    optional ``required`` pair ``(reason, ok_column)`` for a mandatory member.
    """
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(value.rlike(r"^\s*$"), F.lit("blank"))
        .when(~is_json(value), F.lit("malformed"))
        .when(~is_json_object(value), F.lit("not_object"))
    )
    if required is not None:
        name, ok = required
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
    return reason


def as_integer(text: Column) -> Column:
    """A JSON leaf (number or string) as BIGINT; null when absent or not an integer."""
    return text.try_cast("bigint")


def is_bad_integer(text: Column) -> Column:
    """True when a leaf is present but does not hold an integer."""
    return text.isNotNull() & as_integer(text).isNull()


def as_decimal(text: Column, precision: int = 16, scale: int = 2) -> Column:
    """A decimal string (or number) as DECIMAL(p, s); null when not numeric."""
    return text.try_cast(f"decimal({precision},{scale})")


def epoch_millis(ts: Column) -> Column:
    """A TIMESTAMP as epoch milliseconds."""
    return F.unix_millis(ts)


def parse_once(df, value_col: str, schema, out: str = "env"):
    """Add ``out`` = ``from_json(value_col, schema)``, evaluated once per row.

    The parse sits in a one-row generator: filters on its fields then stay
    above it instead of being pushed below with a copy of the parse, which
    would re-read the same message text once per referenced field.
    """
    parsed = F.array(F.struct(F.from_json(F.col(value_col), schema).alias(out)))
    return df.select("*", F.inline(parsed))
