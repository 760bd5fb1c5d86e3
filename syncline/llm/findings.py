"""Join per-document analysis results back to the source texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.operators.keyed import lookup

MAX_BROADCAST_BYTES = 64 << 20

# Upper bound on the in-memory size of a findings row, excluding eight bytes per array element.
_ROW_BYTES = 128


def join_findings(
    texts: DataFrame, findings: DataFrame, how: str, key: str = "key"
) -> DataFrame:
    """Join wide ``texts`` to staged ``findings``, which has one row of fixed-size values and numeric arrays per ``key``.

    The size of the findings is estimated first. If it is within :data:`MAX_BROADCAST_BYTES`, they are broadcast
    to avoid shuffling the texts. Otherwise both sides are shuffled, with the same result.
    """
    array_cols = [name for name, dtype in findings.dtypes if dtype.startswith("array")]
    row_bytes = sum(
        (8 * F.size(name).cast("long") for name in array_cols), F.lit(_ROW_BYTES)
    )
    if (findings.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return texts.join(F.broadcast(findings), key, how)
    return lookup(texts, findings, [key], how)
