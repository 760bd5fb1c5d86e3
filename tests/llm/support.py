"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sé", "vo", "ni", "dra", "pe", "shi", "gu"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Ünï 😀 çödé\xa0joined\N{EM SPACE}too",
    "\x00\x01 a\x0bb\x0cc\r\nd",
    "\n\n\n",
]


def make_documents_df(spark, rows, n_partitions=3, **extra_columns):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``extra_columns`` as string columns."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    strings = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **strings})
    ).repartition(n_partitions)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def words(rng: random.Random, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def random_sentence(rng: random.Random):
    return " ".join(words(rng, rng.randint(6, 16))).capitalize() + "."


def random_text(rng: random.Random, n_lines):
    return "\n".join(
        " ".join(random_sentence(rng) for _ in range(rng.randint(1, 3)))
        for _ in range(n_lines)
    )


def sort_rows(rows):
    return sorted(rows, key=repr)
