"""Tests for the column functions against known values."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from syncline.functions import calls, names, notes, text, times
from tests.support import evaluate, make_doc_link, make_note


def assert_maps(spark, column_fn, cases):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, list(cases)), strict=True)) == cases
    )


def test_fingerprint_hashes_raw_bytes(spark):
    cases = {
        "abc": "900150983cd2",
        "abc\n": "0bee89b07a24",
        " ": "7215ee9c7d9d",
        "şğü": "0886810d79ac",
        None: None,
    }
    assert_maps(spark, text.fingerprint, cases)


def test_splits_and_trims_lines(spark):
    assert_maps(spark, text.lines, {"a\r\n\n b\n": ["a\r", " b"], "\n": []})
    assert_maps(
        spark, text.trimmed_lines, {"a\r\n \t\n b c \n": ["a", "b c"], " \f": [" \f"]}
    )


def test_extracts_first_doc_id_and_hash_independently(spark):
    cases = {
        None: (None, None),
        "free text": (None, None),
        make_note("D1", "abc", "ali"): ("D1", "900150983cd2"),
        "/document/d/A_b-1/x?h=abCD": ("A_b-1", "ab"),
        "/document/d/A&h=ABC": ("A", None),
        "/document/d/A?hash=12": ("A", None),
        "?h=abc": (None, "abc"),
        "/document/d/A\n/document/d/B?h=Z&h=12": ("A", "12"),
    }
    assert_maps(
        spark,
        lambda note: F.struct(
            notes.extract_doc_id(note), notes.extract_content_hash(note)
        ),
        cases,
    )


def test_synced_note_round_trips_for_any_username(spark):
    def build_and_parse_note(username):
        note = notes.build_synced_note(
            notes.doc_link(F.lit("D1"), "https://x"), F.lit("0123456789ab"), username
        )
        return F.struct(
            notes.extract_doc_id(note),
            notes.extract_content_hash(note),
            notes.classify_note(note, username, "https://x"),
        )

    usernames = ["", "&h=ff", "/document/d/X", "a\nb", "😀#"]
    assert_maps(
        spark,
        build_and_parse_note,
        dict.fromkeys(usernames, ("D1", "0123456789ab", "canonical")),
    )


@pytest.mark.parametrize(
    "link_base", ["", "https://x/document/d/all", "https://x/?h=1"]
)
def test_rejects_link_base_that_would_corrupt_sync_state(link_base):
    with pytest.raises(ValueError):
        notes.doc_link("doc_id", link_base)


def test_classifies_notes(spark):
    canonical_note = make_note("D1", "abc", "ali")
    cases = {
        None: "empty",
        "": "empty",
        " ": "free_text",
        canonical_note: "canonical",
        canonical_note + "\n": "linked",
        make_note("D1", "abc", "veli"): "linked",
        make_doc_link("D1") + "&h=abc#ali": "linked",
    }
    assert_maps(
        spark,
        lambda note: notes.classify_note(
            note, F.lit("ali"), "https://docs.example.com"
        ),
        cases,
    )


def test_replacement_link_base_is_treated_as_literal(spark):
    cases = {
        "http://a:1/document/d/X https://c/document/d/Y": "$1\\/document/d/X $1\\/document/d/Y",
        "https://b/other/document/d/X": "https://b/other/document/d/X",
        "HTTP://a/document/d/X": "HTTP://a/document/d/X",
        None: None,
    }
    assert_maps(spark, lambda note: notes.replace_link_base(note, "$1\\"), cases)


def test_document_title_strips_prefix_and_sanitizes_characters(spark):
    cases = {
        "vps1_ali": "ali",
        "vps1_a_b": "a_b",
        "eu_2_ali": "2_ali",
        "ali": "ali",
        "vps1_": "",
        "vps1_Şa h#1": "_a_h_1",
        "vps1_a😀b": "a__b",
        "a\nb_c\n": "c_",
    }
    assert_maps(spark, names.document_title, cases)


def test_request_ids_are_unique_and_preserve_account_order(spark):
    accounts = [
        ("a", ""),
        ("a", "b/c"),
        ("a", "\uffee"),
        ("a", "😀"),
        ("a-", "a"),
        ("a/b", "c"),
        ("ab", ""),
    ]
    df = spark.createDataFrame(accounts, "origin string, username string")
    ids = [
        row[0] for row in df.select(names.build_account_request_id(F.lit(7))).collect()
    ]
    assert ids == sorted(set(ids))


def test_classifies_fetch_results(spark):
    cases = {
        (None, "x"): "no_answer",
        (403, None): "forbidden",
        (400, "x"): "http_error",
        (599, "x"): "http_error",
        (200, ""): "empty",
        (200, None): "empty",
        (399, " "): "usable",
        (600, "x"): "usable",
    }
    df = spark.createDataFrame(list(cases), "status int, body string")
    assert [
        row[0] for row in df.select(calls.classify_fetch_result()).collect()
    ] == list(cases.values())


def test_utc_dates_and_time_units_round_down(spark):
    date_cases = {
        "2025-03-06 23:59:59.999999Z": date(2025, 3, 6),
        "1969-12-31 23:59:59.5Z": date(1969, 12, 31),
    }
    assert_maps(
        spark, lambda value: times.to_utc_date(value.cast("timestamp")), date_cases
    )
    assert_maps(
        spark,
        lambda value: times.to_whole_units(value.cast("long"), times.MILLISECOND),
        {"1999": 1, "-1": -1},
    )
