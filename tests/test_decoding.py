"""Tests for decoding JSON bodies and log lines. The malformed inputs and secrets are synthetic."""

import json

from syncline.operators.accounts import add_skip_reason
from syncline.sources.decoding import decode_object
from syncline.sources.listings import decode_listings, listed_users, explode_users
from syncline.sources.logs import read_events
from syncline.sources.schemas import LISTINGS, LOG_LINES
from syncline.sources.wire import (
    read_requests,
    read_responses,
    request_body,
    add_secret,
)
from tests.support import timestamp_at, collect_sorted_rows


def decode_bodies(spark, bodies):
    decoded_df = decode_object(
        spark.createDataFrame([(body,) for body in bodies], "body string"),
        "body",
        "a string",
        "value",
    )
    return {row.body: row.value and tuple(row.value) for row in decoded_df.collect()}


def make_decoded_listing_df(spark, body, status=200):
    return decode_listings(
        spark.createDataFrame([(1, "o", timestamp_at(), status, body)], LISTINGS.schema)
    )


def test_accepts_only_a_single_strict_json_object(spark):
    bodies = [
        *(None, "", " ", "null", "42", '"a"', "[]", '[{"a":"x"}]'),
        *(
            '{"a":"x"',
            '{"a":"x",}',
            "{'a':'x'}",
            '{a:"x"}',
            '{"a":01}',
            '{"b":NaN}',
            '{"a":"\t"}',
            '{"b":"\\q"}',
        ),
        *(
            '{"a":"x"} junk',
            '{"a":"x"}{}',
            '{"a":"x"},{}',
            '{"a":"x"}}',
            '{"a":"x"}]',
            '{"a":"x"}]}',
            '{"a":"x"},',
        ),
        *('\ufeff{"a":"x"}', '{"a":"x"} // comment', '{"a":"x","b":{"c":}}'),
    ]
    assert decode_bodies(spark, bodies) == dict.fromkeys(bodies)


def test_rejects_json_injection_into_envelope(spark):
    suffixes = [
        '],"x":[1',
        '],"complete":true} junk',
        ',{"seal":"guess"}]}',
        '],"found":[{},{"a":"y"}',
        ',{"b":[1',
    ]
    bodies = ['{"a":"x"}' + suffix for suffix in suffixes] + ['{"a":"\t,"b":1}']
    assert decode_bodies(spark, bodies) == dict.fromkeys(bodies)
    assert collect_sorted_rows(
        make_decoded_listing_df(spark, '{"users":[{"username":"a"}]}],"x":[1'),
        "listing_state",
    ) == [("unreadable",)]
    payload_df = spark.createDataFrame(
        [(200, '{"ok":true,"action":"delete"}],"x":[1')], "status int, body string"
    )
    assert collect_sorted_rows(read_responses(payload_df), "ok") + collect_sorted_rows(
        read_requests(payload_df), "action"
    ) == [(False,), (None,)]


def test_string_elements_are_not_parsed_as_users(spark):
    body = r'{"users": [{"username": "x", "username": "{a"}, "{\"username\":\"ghost\"}", "\u007B\"username\":1}"]}'
    assert collect_sorted_rows(
        explode_users(make_decoded_listing_df(spark, body)), "element_no", "username"
    ) == [(0, "{a"), (1, None), (2, None)]


def test_decodes_fields_as_strings(spark):
    cases = {
        ' \n{"a": "x", "other": [1]}\r\n': ("x",),
        "{}": (None,),
        '{"A": "x"}': (None,),
        '{"a": null}': (None,),
        '{"a": ""}': ("",),
        '{"a": 404}': ("404",),
        '{"a": false}': ("false",),
        '{"a": {"b": [1, "c"]}}': ('{"b":[1,"c"]}',),
        '{"a": "x", "a": "y"}': ("y",),
        '{"a": "\\ud83d\\ude00\\u0000", "corrupt": "no"}': ("😀\0",),
    }
    assert decode_bodies(spark, cases) == cases


def test_invalid_element_does_not_affect_other_elements(spark):
    users = [
        {"username": "a"},
        5,
        None,
        [{"username": "b"}],
        '{"username": "c"}',
        {"username": 7, "subscription_url": "/s"},
    ]
    users_df = add_skip_reason(
        explode_users(make_decoded_listing_df(spark, json.dumps({"users": users})))
    )
    assert collect_sorted_rows(users_df, "element_no", "username", "skip_reason") == [
        (0, "a", "skip_no_url"),
        *((element_no, None, "invalid") for element_no in range(1, 5)),
        (5, "7", None),
    ]


def test_duplicate_username_keeps_last_record_even_with_nulls(spark):
    body = json.dumps({"users": [{"username": "", "note": "first"}, {"username": ""}]})
    assert collect_sorted_rows(
        listed_users(make_decoded_listing_df(spark, body)), "username", "note"
    ) == [("", None)]


def test_failed_listing_is_not_decoded(spark):
    assert collect_sorted_rows(
        make_decoded_listing_df(spark, '{"users": [{}]}', status=500),
        "listing_state",
        "users",
    ) == [("failed", None)]
    assert collect_sorted_rows(
        make_decoded_listing_df(spark, '{"users": {}}'), "listing_state", "users"
    ) == [("unreadable", None)]
    assert collect_sorted_rows(
        make_decoded_listing_df(spark, '{"users": []}'), "listing_state", "users"
    ) == [("ok", [])]


def test_request_serialization_round_trip(spark):
    content = ' "\\\r\n\0\u2028😀' + "long line " * 300_000
    request_rows = [("create", 'o_"x"', None, content), ("update", None, "D1", " ")]
    requests_df = spark.createDataFrame(
        request_rows, "action string, name string, doc_id string, content string"
    )
    decoded_df = read_requests(
        requests_df.select(add_secret(request_body(), 'made"up').alias("body"))
    )
    assert collect_sorted_rows(
        decoded_df, "secret", "action", "name", "doc_id", "content"
    ) == [
        ('made"up', "create", 'o_"x"', None, content),
        ('made"up', "update", "user", "D1", " "),
    ]


def test_ok_requires_boolean_true_and_success_status(spark):
    replies = [
        (200, '{"ok": true}'),
        (200, '{"ok": "true"}'),
        (200, '{"ok": 1}'),
        (503, '{"ok": true}'),
        (None, None),
    ]
    responses_df = read_responses(
        spark.createDataFrame(replies, "status int, body string")
    )
    assert [row.ok for row in responses_df.collect()] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_log_parsing_drops_duplicate_and_malformed_lines(spark):
    lines = [
        "2025-03-06 00:00:01,250 [INFO] create done: a: b ",
        "2025-03-06 00:00:01,250 [INFO] create done: a: b ",
        "2025-03-06 00:00:02,000 [ERROR] ",
        "2025-03-06 00:00:03,000 [INFO] two\nlines: ",
        "2025-02-30 00:00:00,000 [INFO] no such day",
        "2025-03-06 24:00:00,000 [INFO] no such hour",
        "2025-03-06 23:59:60,000 [INFO] no such second",
        "2025-03-06 00:00:00,000 [DEBUG] other level",
        "2025-03-06 00:00:00,000 [INFO]",
        "x\n2025-03-06 00:00:00,000 [INFO] not at the start",
        None,
    ]
    events_df = read_events(
        spark.createDataFrame(
            [("o", *numbered_line) for numbered_line in enumerate(lines)],
            LOG_LINES.schema,
        )
    )
    assert collect_sorted_rows(events_df.drop("origin")) == [
        (0, timestamp_at(1.25), "INFO", "create done", "a: b "),
        (2, timestamp_at(2), "ERROR", "", None),
        (3, timestamp_at(3), "INFO", "two\nlines", ""),
    ]
