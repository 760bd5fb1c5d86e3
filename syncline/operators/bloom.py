"""A Bloom filter built and probed in Spark SQL, used to drop rows at scan time that cannot match a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is sent to every task. At this size it holds about 30 million keys before it saturates.
MAX_FILTER_BYTES = 16 << 20

_BITS_PER_KEY = 4
_WORD_BITS = 64
# The false positive rate is about 1 in 100 at a fill ratio of 0.25, and 1 in 6 at 0.6.
_TARGET_FILL_RATIO = 0.25
_MAX_FILL_RATIO = 0.6


def might_contain(
    keys: DataFrame, column: str, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate that is true where the value of ``column`` occurs in ``keys``, with some false positives.

    The filter is built eagerly and never exceeds ``max_bytes``. If there are too many keys for that size, the
    predicate is always true. All bits of a key are in one word, so each probe reads the filter once.
    """
    n_words = 1 << max(max_bytes // 8, 1).bit_length() - 1
    word_masks = (
        keys.groupBy(_word_index(column, n_words))
        .agg(F.bit_or(_bit_mask(column)))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    if _fill_ratio(words) > _MAX_FILL_RATIO:
        return F.lit(True)
    # The bitwise OR of a filter's two halves is the filter for the same keys at half the size.
    while (
        len(words) > 1
        and _fill_ratio(halved := np.bitwise_or(*np.split(words, 2)))
        <= _TARGET_FILL_RATIO
    ):
        words = halved
    table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    word = F.get(
        keys.sparkSession.createDataFrame(table).scalar(),
        _word_index(column, len(words)),
    )
    return F.bitwise_not(word).bitwiseAND(_bit_mask(column)) == 0


def _word_index(column: str, n_words: int) -> Column:
    return F.pmod(F.hash(column), F.lit(n_words))


def _bit_mask(column: str) -> Column:
    """Return the key's bit mask within its word. A shift uses only the lowest six bits of the shift distance."""
    shifts = (
        f"shiftleft(1L, int(shiftright(xxhash64(`{column}`), {58 - 6 * n})))"
        for n in range(_BITS_PER_KEY)
    )
    return F.expr(" | ".join(shifts))


def _fill_ratio(words: np.ndarray) -> float:
    return np.bitwise_count(words.view(np.uint64)).mean() / _WORD_BITS
