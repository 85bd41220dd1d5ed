"""JSON property access on event payloads, through Spark's VARIANT type.

Parsing into VARIANT keeps the JSON type of each value, so a number can be
told from numeric text, a boolean or a nested value without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterworks.functions.numbers import QTY

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")
_NUMBER = rf"\A({'|'.join(_NUMBER_KINDS)}|DECIMAL\(.*)\z"
_SCALAR = rf"\A({'|'.join(_NUMBER_KINDS)}|DECIMAL\(.*|STRING|BOOLEAN)\z"
#: Text that is wholly a finite decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def parse(text: Column) -> Column:
    """JSON text to VARIANT; malformed text gives null."""
    return F.try_parse_json(text)


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), ARRAY<...>, OBJECT<...>; null when the value is absent."""
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return kind(v).rlike(_NUMBER)


def is_integer(v: Column) -> Column:
    k = kind(v)
    return k.isin(*_INTEGER_KINDS) | (k.startswith("DECIMAL") & k.endswith(",0)"))


def is_string(v: Column) -> Column:
    return kind(v) == "STRING"


def is_object(v: Column) -> Column:
    """Whether it is an object; unlike :func:`kind`, this does not look at all that it holds."""
    return as_map(v).isNotNull()


def is_scalar(v: Column) -> Column:
    """String, number or boolean (JSON null, arrays and objects are not)."""
    return kind(v).rlike(_SCALAR)


def field(v: Column, name: str) -> Column:
    """Top-level field of a VARIANT object (null if absent or not an object)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def as_map(v: Column) -> Column:
    """A VARIANT object as ``map<string,variant>``; null for any other kind."""
    return v.try_cast("map<string,variant>")


def string_value(v: Column) -> Column:
    """The exact text of a JSON string value, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def value_text(v: Column) -> Column:
    """Text of a scalar as sent: strings unquoted, numbers and booleans as written;
    null for JSON null or absent; JSON text for arrays and objects."""
    k = kind(v)
    return (F.when(v.isNull() | (k == "VOID"), F.lit(None).cast("string"))
            .when(k.startswith("ARRAY") | k.startswith("OBJECT"), F.to_json(v))
            .otherwise(F.try_variant_get(v, "$", "string")))


def has_quantity(v: Column) -> Column:
    """Whether a property value is a JSON number, or text that is wholly a decimal number."""
    return F.coalesce(is_number(v) | string_value(v).rlike(DECIMAL_TEXT), F.lit(False))


def quantity(v: Column, k: Column | None = None) -> Column:
    """Billable quantity of a property value ``v`` of :func:`kind` ``k``, as ``decimal(24,6)``.

    A JSON number, or a string that is wholly a finite decimal number, rounded
    half away from zero to 6 places. Absent, null, boolean and other text
    ('NaN', 'n/a') give 0. A number too large for the type stops the job: as 0 it
    would never be billed.

    Both are read several times and Spark works out an expression anew in each branch, so
    over many rows they should be columns of their own.
    """
    k = kind(v) if k is None else k
    wide = "decimal(38,18)"
    number, text = k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL"), F.try_variant_get(v, "$", "string")
    is_text = (k == "STRING") & text.rlike(DECIMAL_TEXT)
    raw = F.when(number, F.try_variant_get(v, "$", wide)).when(is_text, text.try_cast(wide))
    too_large = F.raise_error(F.concat(F.lit("quantity out of range: "), F.to_json(v))).cast(QTY)
    return F.coalesce(F.round(raw, 6).try_cast(QTY), F.when(number | is_text, too_large), F.lit(0).cast(QTY))
