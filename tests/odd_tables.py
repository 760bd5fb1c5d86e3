"""Small random tables with edge-case values, ties, duplicates and skewed keys.

All data, including the secrets and the malformed JSON and log lines, is synthetic.
"""

import json
import random

from tests.support import (
    timestamp_at,
    make_doc_link,
    doc_id_for_request,
    make_note,
    make_request_body,
    short_hash,
)

ORIGINS = ["a", "a_b", "a-b", "a/b", "é", "😀", "\uffee", "retired"]
USERNAMES = [
    "u",
    "U",
    "u ",
    "",
    "b_u",
    "b/u",
    'q"\\',
    "x#1",
    "😀",
    "\uffee",
    "ş\n",
    "a: b",
    "&h=ff",
    "7",
    "v",
    "w",
]
DOC_IDS = [
    "D1",
    "d1",
    "D_2",
    "D-3",
    "404",
    doc_id_for_request("r3"),
    *(f"X{number}" for number in range(34)),
]
# Two different texts with the same short hash.
HASH_COLLISION_TEXTS = ["c47957cad71f", "6b78496a656a"]
TEXTS = [
    "a\nb\n",
    "b\na\n",
    " a\r\n\tb\n\n",
    "a\na\nb",
    "a\nb\nb",
    " ",
    "\n",
    'ş😀"\\\u2028',
    *HASH_COLLISION_TEXTS,
]
STATUSES = [200] * 12 + [204, 399, 600, None, 400, 403, 403, 599]
ACTIONS = ["create", "update", "update", "update", "delete", "CREATE", "", None]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    '"x"',
    "{",
    "{'ok': true}",
    "<html>",
    '{"users": []} x',
    "{}{}",
]
LOG_MESSAGES = [
    *["[INFO] service started: x"] * 6,
    *(
        f"[INFO] users listed: {count}"
        for count in ("0", "3", "12", "007", "1234567890", "٣", "3\n")
    ),
    "[INFO] users listed",
    "[ERROR] users listed: 5",
    *(
        f"[INFO] {action} {stage}: {name}"
        for action in ("create", "update")
        for stage in ("started", "done")
        for name in ("u", "a: b", "")
    ),
    "[INFO] create started",
    "[INFO] ",
    "[INFO] two\nlines: here",
    "[ERROR] login failed: 401",
    "[ERROR] fetch failed: 403 from x",
    "[ERROR] fetch failed",
    "[ERROR] create failed: u",
    "[ERROR] settings incomplete",
    "[WARN] unknown level",
    "[INFO]",
]
MALFORMED_LOG_LINES = [
    None,
    "",
    "no header",
    "2025-02-30 10:00:00,000 [INFO] users listed: 1",
    "2025-03-06 25:00:00,000 [INFO] users listed: 1",
    "2025-03-06 10:00:60,000 [INFO] users listed: 1",
    "2025-3-6 10:00:00,000 [INFO] users listed: 1",
    " 2025-03-06 10:00:00,000 [INFO] users listed: 1",
]


def generate_edge_case_tables(seed):
    """Generate rows for every landing table. The first value of each list above is a hot key."""
    rng = random.Random(seed)
    accounts = [
        (
            origin,
            username,
            _random_subscription_url(rng, username),
            _random_note(rng, username),
        )
        for origin in ORIGINS
        for username in USERNAMES
        if origin == ORIGINS[0] or rng.random() < 0.6
    ]
    fetches = [_random_fetch(rng, fetch_id) for fetch_id in range(1500)]
    tables = {
        "accounts": accounts,
        "listings": [_random_listing(rng, listing_id) for listing_id in range(70)],
        "fetches": fetches,
        "raw_requests": [_random_request(rng, i, fetches) for i in range(400)],
        "replies": [_random_reply(rng, reply_id, accounts) for reply_id in range(150)],
        "log_lines": [
            (_skewed_choice(rng, ORIGINS), line_no, _random_log_line(rng, line_no))
            for line_no in range(900)
        ],
    }
    tables["log_lines"] += [
        (origin, 1000 + line_no, line)
        for origin, line_no, line in tables["log_lines"][::5]
    ]
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    origins = [
        (name, _base_url(name), rng.choice([None, 30, 600]))
        for name in [*ORIGINS[:-1], "idle"]
    ]
    return {
        **tables,
        "origins": origins,
        "docs": [_random_document(rng, doc_id) for doc_id in DOC_IDS],
    }


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng):
    return timestamp_at(
        rng.choice([-3, -1, 0, 0, 0.5, 2]) * 86400
        + rng.randrange(12) * 75
        + rng.choice([0, 0, 0.000999])
    )


def _base_url(origin):
    return f"https://{origin}.example" + "/" * (origin == "a-b")


def _random_subscription_url(rng, username):
    return rng.choice(
        [f"/s/{username}"] * 6
        + ["https://hot.example/s", "https://hot.example/s", "s", "//x", "", None]
    )


def _random_note(rng, username):
    doc_id = _skewed_choice(rng, [*DOC_IDS[:18], "gone"])
    text = rng.choice(TEXTS)
    canonical = make_note(doc_id, text, username)
    variants = [
        canonical + "\n",
        canonical.replace("docs.example.com", "old.example:80"),
        make_note(doc_id, text, "other"),
    ]
    other_notes = [
        make_doc_link(doc_id),
        f"{make_doc_link('gone')} was {canonical}",
        f"?h={short_hash(text)}",
        "free text",
        "",
        None,
    ]
    return rng.choice(
        [canonical] * 4
        + variants
        + other_notes
        + [f"https://mirror.example.org/document/d/{doc_id}?h=abCD"]
    )


def _random_document(rng, doc_id):
    title = rng.choice(["u", "u", "v", "w", "a_u", "b_u", "__", ""])
    sharing = rng.choice(["link_view"] * 6 + ["private", None])
    return (
        doc_id,
        title,
        _skewed_choice(rng, [*TEXTS, "", None]),
        sharing,
        rng.random() < 0.15,
    )


def _random_listing(rng, listing_id):
    users = [
        {
            "username": name,
            "subscription_url": _skewed_choice(rng, [f"/s/{name}", "/s/u", "", None]),
            "note": _random_note(rng, name),
        }
        for name in rng.choices(USERNAMES, k=rng.randrange(14))
    ]
    users += rng.sample(
        [
            None,
            7,
            "gone",
            [],
            {},
            {"username": 7},
            {"note": "x"},
            '{"username": "quoted"}',
        ],
        2,
    )
    rng.shuffle(users)
    body = json.dumps({"users": users, "total": 1})
    if rng.random() < 0.2:
        body = rng.choice(
            [
                *MALFORMED_JSON,
                body[:-1],
                "{}",
                '{"users": null}',
                '{"users": "x"}',
                '{"users": []}',
            ]
        )
    return (
        listing_id,
        _skewed_choice(rng, ORIGINS),
        _random_timestamp(rng),
        _skewed_choice(rng, STATUSES),
        body,
    )


def _random_fetch(rng, fetch_id):
    is_hot_key = rng.random() < 0.2
    origin, username = (
        (ORIGINS[0], USERNAMES[0])
        if is_hot_key
        else (_skewed_choice(rng, ORIGINS), rng.choice(USERNAMES))
    )
    url = _skewed_choice(
        rng,
        ["https://hot.example/s", *[f"{_base_url(origin)}/s/{username}"] * 20, "s", ""],
    )
    body = _skewed_choice(rng, [*TEXTS, f"only for {origin} {username}", "", None])
    fetched_at = _random_timestamp(rng)
    status = rng.choice(STATUSES)
    elapsed_ms = _skewed_choice(rng, [None, *range(900)])
    return fetch_id, origin, username, url, fetched_at, status, elapsed_ms, body


def _random_request(rng, request_no, fetches):
    _, origin, username, _, fetched_at, _, _, text = rng.choice(fetches)
    target_doc_id = _skewed_choice(
        rng,
        [
            *DOC_IDS[:8],
            *(doc_id_for_request(f"r{i}") for i in range(20)),
            404,
            "gone",
            "",
            None,
        ],
    )
    fields = {
        "username": _skewed_choice(
            rng, [f"{origin}_{username}"] * 3 + ["plain", "", None]
        ),
        "doc_id": target_doc_id,
        "content": text,
    }
    action = "create" if request_no < 15 else rng.choice(ACTIONS)
    body = make_request_body(
        action, **{name: value for name, value in fields.items() if rng.random() < 0.9}
    )
    if rng.random() < 0.15:
        body = rng.choice(
            [
                *MALFORMED_JSON,
                "{}",
                *(
                    make_request_body(action, secret=invalid_secret)
                    for invalid_secret in ("", "x", 1, "1", None)
                ),
            ]
        )
    received_at = timestamp_at(
        (fetched_at - timestamp_at()).total_seconds()
        + rng.choice([-1, 0, 0.0015, 60, 75, 75.000001])
    )
    return f"r{request_no}", rng.randrange(-20, 200), received_at, body


def _random_reply(rng, reply_id, accounts):
    origin, username, _, _ = rng.choice(accounts)
    response = {
        "ok": _skewed_choice(rng, [True, True, False, "true", 1, None]),
        "doc_id": _skewed_choice(rng, [f"N{reply_id}", "", None, 5]),
        "doc_link": rng.choice(
            [f"https://old.example/document/d/N{reply_id}?x", "", None]
        ),
    }
    body = rng.choice(MALFORMED_JSON) if rng.random() < 0.1 else json.dumps(response)
    return (
        reply_id,
        origin,
        username,
        _random_timestamp(rng),
        _skewed_choice(rng, STATUSES),
        body,
    )


def _random_log_line(rng, line_no):
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_LOG_LINES)
    logged_at = timestamp_at(
        line_no // 3 * 600 + rng.choice([0, 0, 0, 0.001, 7.5, -900])
    )
    return f"{logged_at:%Y-%m-%d %H:%M:%S},{logged_at.microsecond // 1000:03d} {rng.choice(LOG_MESSAGES)}"
