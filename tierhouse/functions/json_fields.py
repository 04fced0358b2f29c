"""Typed access to JSON message bodies, where a value of the wrong JSON type is null instead of being coerced."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column, evaluate_once, quoted

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Expr, keys: Sequence[str]) -> Column:
    """A struct of the top-level `keys` as variants; null unless the text is exactly one complete JSON object.

    The parser stops after the first value and ignores what follows. So the body is parsed as the first element of an
    array whose second is the body's own hash: that turns up in its place only if the body was one sound value.
    """
    text = column(text)
    seal = F.xxhash64(text).cast("string")
    fields = ", ".join(f"{quoted(key)} variant" for key in keys)
    sealed = F.concat(F.lit("["), text, F.lit(', {"_seal": "'), seal, F.lit('"}]'))
    parsed = F.from_json(
        sealed, f"array<struct<{fields}, _seal string>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed, lambda pair: F.when(F.get(pair, 1)["_seal"] == seal, F.get(pair, 0))
    )


def _cast_variant(value: Expr, json_types: str, data_type: str) -> Column:
    value = column(value)
    return F.when(
        F.schema_of_variant(value).rlike(f"^({json_types})"), value.try_cast(data_type)
    )


def json_string(value: Expr) -> Column:
    return _cast_variant(value, "STRING", "string")


def json_integer(value: Expr, data_type: str = "int") -> Column:
    return _cast_variant(value, "BIGINT", data_type)


def json_decimal(value: Expr, text: Expr, key: str, data_type: str) -> Column:
    """The number `value`, found under `key` in the object `text`, rounded exactly, with halves away from zero.

    A variant holds a number with an exponent or very many digits as a double, so that one is read again from the
    text. Numbers that no decimal could tell from 0 or hold at all are not, since an exponent may be enormous.
    """
    value = column(value)
    blurred = (F.schema_of_variant(value) == "DOUBLE") & F.abs(
        value.try_cast("double")
    ).between(1e-39, 1e39)
    exact = F.from_json(column(text), f"{quoted(key)} {data_type}")[key]
    return F.when(blurred, exact).otherwise(
        _cast_variant(value, "BIGINT|DECIMAL|DOUBLE", data_type)
    )
