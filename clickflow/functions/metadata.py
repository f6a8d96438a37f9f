"""Decoding the JSON ``metadata`` column into typed cart and order fields.

``from_json`` with a fixed struct schema decodes JSON escapes and reads
prices as exact decimals.  A text is a valid payload only when it is one
JSON object and nothing else.  Spark's JSON reader stops after the first
value, so each text is parsed once as the first element of an array whose
second element carries the text's hash: only a text that is one whole value
leaves two elements and lets the reader get to its hash.  Single quotes and
NaN, which the reader would otherwise tolerate, are switched off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from clickflow.model import METADATA_SCHEMA

VALID = "valid"
INVALID = "invalid"
_END = StructField("_end", LongType())
# Read as a double, which takes JSON numbers only; a decimal also takes quoted text.
_PAYLOAD_FIELDS = [StructField(f.name, DoubleType()) if f.name == "order_total" else f for f in METADATA_SCHEMA]
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parsed(text: Column, fields: list[StructField]) -> Column:
    """The text and its hash, parsed as the two elements of one array."""
    end = F.concat(F.lit(',{"_end":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(F.concat(F.lit("["), text, end), ArrayType(StructType([*fields, _END])), _STRICT)


def _is_whole(text: Column, parsed: Column) -> Column:
    """True when ``parsed`` shows one object, False when not, NULL for a NULL text."""
    whole = (F.size(parsed) == 2) & parsed[0].isNotNull() & (parsed[1]["_end"] == F.xxhash64(text))
    return F.when(text.isNotNull(), F.coalesce(whole, F.lit(False)))


def _payload(element: Column) -> Column:
    exact = element["order_total"].try_cast("decimal(18,2)").alias("order_total")
    return F.struct(*[exact if f.name == "order_total" else element[f.name].alias(f.name) for f in METADATA_SCHEMA])


def is_json_object(text: Column | str = "metadata") -> Column:
    """True when the text is one JSON object, False when not, NULL for NULL."""
    t = _col(text)
    return _is_whole(t, _parsed(t, []))


def metadata_state(text: Column | str = "metadata") -> Column:
    """'valid', 'invalid' or NULL (for NULL metadata)."""
    return F.when(is_json_object(text), F.lit(VALID)).when(
        _col(text).isNotNull(), F.lit(INVALID)
    )


def decode_metadata(text: Column | str = "metadata") -> Column:
    """The payload as a struct; NULL unless the text is one JSON object.

    ``order_total`` is NULL unless it is a JSON number; its cents are exact up to 90 trillion.
    """
    t = _col(text)
    parsed = _parsed(t, _PAYLOAD_FIELDS)
    return F.when(_is_whole(t, parsed), _payload(parsed[0]))


def with_payload(rows: DataFrame, text: str = "metadata", state: str = "state", payload: str = "m") -> DataFrame:
    """Add ``metadata_state`` and ``decode_metadata`` of the ``text`` column.

    The JSON is parsed inside a generator, so filters on the payload are not
    pushed below it and the text is parsed once per row, not once per use.
    """
    t, parsed = F.col(text), F.col("_parsed")
    once = rows.select("*", F.inline(F.array(F.struct(_parsed(t, _PAYLOAD_FIELDS).alias("_parsed")))))
    whole = _is_whole(t, parsed)
    return once.select(
        *rows.columns,
        F.when(whole, F.lit(VALID)).when(t.isNotNull(), F.lit(INVALID)).alias(state),
        F.when(whole, _payload(parsed[0])).alias(payload),
    )


def line_amount(price: Column, quantity: Column) -> Column:
    """price times quantity as DECIMAL(18,2); NULL when either is NULL."""
    return (price * quantity).cast("decimal(18,2)")


def computed_total(products: Column) -> Column:
    """Exact sum of price times quantity over an order's lines.

    NULL when any line lacks a price or a quantity, 0.00 for no lines.
    """
    return F.aggregate(
        products,
        F.lit(0).cast("decimal(18,2)"),
        lambda acc, p: (acc + p["product_price"] * p["quantity"]).cast("decimal(18,2)"),
    )


def encode_metadata(payload: Column | str) -> Column:
    """A decoded payload back to JSON text; absent (NULL) fields are left out, so
    a payload with no fields becomes ``{}``."""
    return F.to_json(_col(payload))
