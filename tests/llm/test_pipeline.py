"""End-to-end tests for the corpus pipeline and the digests computed by its reports."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from syncline.llm import queries
from syncline.llm.tokenization import decode_ids
from syncline.sources.folders import staged
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def write_input_tables(spark, input_dir, rows, items=()):
    docs = make_documents_df(
        spark, rows, lang=["en"] * len(rows), source=[None] * len(rows)
    )
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long")), "key", "row", "a.b"
    )
    docs.write.parquet(f"{input_dir}/documents.parquet")
    make_documents_df(spark, items).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{input_dir}/benchmark.parquet")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_stage_produces_expected_output(spark, input_dir):
    rng = random.Random(1)
    clean_texts, line, item = (
        [random_text(rng, 8) for _ in range(60)],
        random_text(rng, 9).replace("\n", " "),
        random_text(rng, 2),
    )
    bad_texts = {
        100: " ".join(f"{word}###" for word in words(rng, 100)),
        101: clean_texts[0],
        102: f"{line} Extra",
        103: f"{random_text(rng, 4)} {item} {random_text(rng, 4)}",
    }
    clean_texts += [random_text(rng, 30), random_text(rng, 3000)]
    lines = clean_texts[-2].split("\n")
    bad_texts[104] = "\n".join(
        f"{original} Edited." if i in (7, 15, 22) else original
        for i, original in enumerate(lines)
    )
    rows = [
        *enumerate([*clean_texts, line]),
        *bad_texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (5, clean_texts[5]),
    ]
    write_input_tables(spark, input_dir, rows, [(1, item)])

    docs, dropped_ids = queries.read_corpus_table(spark, input_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = staged(stage(spark, docs, input_dir))
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.select("doc_id").exceptAll(stage_output.select("doc_id"))
                )
            }
        )
        docs = stage_output
    assert dropped_ids == [
        {100, *range(200, 200 + len(EDGE_CASE_TEXTS))},
        {101, 104},
        {5, 102},
        {103},
    ]
    decoded = dict(
        collect_sorted_rows(
            decode_ids(corpus_pipeline.tokenize(spark, docs, input_dir))
        )
    )
    assert decoded == {
        doc_id: text.encode() for doc_id, text in enumerate([*clean_texts, line])
    }


@pytest.mark.parametrize(
    ("stage", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 9, 7, 9, 9])),
)
def test_each_stage_handles_edge_case_rows(spark, input_dir, stage, n_kept):
    write_input_tables(
        spark,
        input_dir,
        [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")],
        [(None, None)],
    )
    assert (
        len(
            stage(
                spark,
                queries.read_corpus_table(spark, input_dir, "documents"),
                input_dir,
            ).collect()
        )
        == n_kept
    )


@pytest.mark.parametrize("report", queries.REPORTS)
def test_each_report_handles_all_null_tables(spark, input_dir, report):
    write_input_tables(spark, input_dir, [(None, None)] * 2, [(None, None)])
    pages = make_documents_df(spark, [(None, None)] * 2, url=[None] * 2).toDF(
        "page_id", "html", "url"
    )
    pages.write.parquet(f"{input_dir}/pages.parquet")
    vectors = spark.createDataFrame(
        [(None, None)] * 2, "vec_id long, embedding array<float>"
    )
    vectors.write.parquet(f"{input_dir}/embeddings.parquet")
    expected = [] if report is queries.whitened_embeddings else [None, None]
    assert [row[0] for row in report(spark, input_dir).collect()] == expected


@pytest.mark.parametrize("n_texts", [0, 3])
def test_pipeline_end_to_end(spark, input_dir, n_texts):
    texts = [random_text(random.Random(n), 8) for n in range(n_texts)]
    write_input_tables(spark, input_dir, list(enumerate(texts * 2)))
    tokens = corpus_pipeline.run(spark, input_dir)
    assert collect_sorted_rows(tokens, "doc_id", "decoded_sha256") == [
        (n, sha256(text)) for n, text in enumerate(texts)
    ]


def test_reports_for_single_document(spark, input_dir):
    # This is a dummy password used only for testing.
    text = "password=abcdefgh"
    write_input_tables(spark, input_dir, [(7, text)])
    assert collect_sorted_rows(queries.secret_report(spark, input_dir)) == [
        (7, 1, 0, 0, sha256("assign:0:17"), "assign:0:17")
    ]
    assert collect_sorted_rows(queries.repeated_passage_report(spark, input_dir)) == [
        (7, 17, 0, 0, sha256(text))
    ]
    assert collect_sorted_rows(queries.token_report(spark, input_dir)) == [
        (7, 5, sha256("28712 28 39305 4299 456"), sha256(text))
    ]
    scores = queries.language_model_scores(spark, input_dir)
    assert scores.columns == [
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    assert collect_sorted_rows(scores, "held_out", "n_tokens") == [
        (zlib.crc32(b"7") % 7 == 2, 2)
    ]
