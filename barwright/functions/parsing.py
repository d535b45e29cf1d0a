"""Typed parsing of JSON leaves held as Variant values.

Vendor bodies and landed lines are parsed once with ``try_parse_json`` (NULL
for anything that is not valid JSON, NaN tokens and truncated text
included).  ``schema_of_variant`` then tells a JSON string from a number or
null, which a string-typed ``from_json`` schema cannot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def with_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the Variant of a text that is exactly one JSON object, white space around it aside; else NULL.

    The parser ignores what follows a value.  The text is therefore parsed as the first
    of two elements, the second being the text's own hash, which is missing or
    displaced if the text closes the list itself.

    The parse is generated as a row of its own: Spark repeats a projected expression in
    every filter and column that uses it, but not a generated one.
    """
    bare = strip(F.col(text))
    parsed = F.try_parse_json(F.concat(F.lit("["), bare, F.lit(","), F.xxhash64(bare).cast("string"), F.lit("]")))
    is_object = bare.startswith("{") & bare.endswith("}")
    listed = rows.select("*", F.explode(F.array(F.when(is_object, F.struct(parsed.alias("list"), F.xxhash64(bare).alias("hash"))))).alias(name))
    whole = F.try_variant_get(F.col(f"{name}.list"), "$[1]", "bigint") == F.col(f"{name}.hash")
    return listed.withColumn(name, F.when(whole, F.try_variant_get(F.col(f"{name}.list"), "$[0]", "variant")))


def kind(v: Column) -> Column:
    """The JSON kind of a Variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null), OBJECT<..>...

    NULL when the value is absent.
    """
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def is_number_kind(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


# White space removed around numbers and dates: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip(text: Column) -> Column:
    return F.trim(text, F.lit(WHITE_SPACE))


def as_text(v: Column) -> Column:
    """The string of a JSON string leaf; NULL for every other kind."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def round4(x: Column) -> Column:
    """Round a double to 4 places on its exact binary value (100.00555 gives 100.0055).

    SQL ``format_number(x, '0.0000')`` formats the exact binary value, as
    Python's ``round`` does; Spark's ``round`` would instead round the shortest
    decimal text half-up and give 100.0056.
    """
    formatted = F.call_function("format_number", x, F.lit("0.0000"))
    return F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(formatted.try_cast("double"))


def leaf_columns(v: Column, name: str) -> list[Column]:
    """``<name>_v`` (the leaf), ``<name>_k`` (its kind) and ``<name>_t`` (its stripped text).

    Selected once in their own projection, so the typed values below reuse them
    instead of re-extracting the leaf for every test.
    """
    leaf = field(v, name)
    return [leaf.alias(f"{name}_v"), kind(leaf).alias(f"{name}_k"), strip(as_text(leaf)).alias(f"{name}_t")]


def price_of(name: str) -> Column:
    """From leaf columns: a JSON number, or a string holding a decimal number, as a 4-place double."""
    k, text, v = F.col(f"{name}_k"), F.col(f"{name}_t"), F.col(f"{name}_v")
    number = (
        F.when(is_number_kind(k), F.try_variant_get(v, "$", "double"))
        .when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    )
    return round4(number)


def volume_of(name: str) -> Column:
    """From leaf columns: a JSON integer, a truncated JSON fraction, or a string of sign and digits."""
    k, text, v = F.col(f"{name}_k"), F.col(f"{name}_t"), F.col(f"{name}_v")
    return (
        F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, "$", "bigint"))
        .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    )


def missing_or_nan(name: str) -> Column:
    """From leaf columns: absent, JSON null, or a string spelling NaN in any case."""
    k, text = F.col(f"{name}_k"), F.col(f"{name}_t")
    return k.isNull() | (k == "VOID") | F.coalesce(F.upper(text) == "NAN", F.lit(False))


def iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text that names a real date, as a DATE; else NULL."""
    return F.when(text.rlike(ISO_DATE_TEXT), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
