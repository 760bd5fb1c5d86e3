"""Strict decoding of JSON objects against a declared schema."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}


def decode_object(
    df: DataFrame, body: Column | str, fields: str, output_col: str
) -> DataFrame:
    """Parse ``body`` into the struct ``output_col``, which is null unless it is exactly one strict JSON object.

    ``fields`` is the DDL of the fields to read; non-string values in a string field are kept as JSON
    text. ``from_json`` alone accepts trailing text, so the body is wrapped in an array between two
    sentinel objects. They hold a random nonce that the body cannot forge through JSON injection.
    """
    nonce = uuid.uuid4().hex
    wrapped_json = F.concat(
        F.lit(f'{{"found":[{{"seal":"{nonce}"}},'),
        body,
        F.lit(f',{{"seal":"{nonce}"}}]}}'),
    )
    schema = f"found array<struct<{fields}, seal string>>, corrupt string"
    # The generator blocks predicate pushdown, so each body is parsed once however often it is referenced.
    parsed = df.withColumn(
        output_col, F.explode(F.array(F.from_json(wrapped_json, schema, STRICT_JSON)))
    )
    items = F.col(output_col)["found"]
    has_sentinels = (
        (F.size(items) == 3)
        & (F.get(items, 0)["seal"] == nonce)
        & (F.get(items, 2)["seal"] == nonce)
    )
    is_single_value = F.col(output_col)["corrupt"].isNull() & has_sentinels
    return parsed.withColumn(
        output_col, F.when(is_single_value, F.get(items, 1).dropFields("seal"))
    )
