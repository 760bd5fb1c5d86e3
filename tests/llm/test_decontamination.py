"""Tests for benchmark decontamination. All questions are synthetic."""

import random
from math import ceil

import pytest

from syncline.llm import decontamination
from syncline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from syncline.llm.queries import contamination_report, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and {} walks {} {} more than {} does. "
    "How far do {} and {} walk altogether on their way there?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", 2.5, "miles", "Alice", "Alice", "Bob"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Émile", "twelve", "km", "Dana", "1,200", "km", "Émile", "Émile", "Dana"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Carl", 3, "miles", "Dana", 4, "kg", "Eve", "Finn", "Gus"
)
SHORT_QUESTION = "name the longest river in europe"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "Yes."),
    (4, None),
    (5, "7 8 9 10 11 12 13 14 15"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_broadcast_windows=0)]
)
def test_flags_only_contaminated_documents(spark, matching):
    filler = random_text(random.Random(1), 3000)
    cases = [
        (f"Homework: {ORIGINAL_QUESTION} Good luck.", [1], False),
        (f"{filler} {CONSISTENT_VARIANT}\n{filler}", [1], True),
        (ORIGINAL_QUESTION.upper().replace(" ", ",\n "), [1], False),
        (ORIGINAL_QUESTION.replace("does.", "does, as everybody knows."), [1], False),
        (
            f"{CONSISTENT_VARIANT} {ORIGINAL_QUESTION} Also {SHORT_QUESTION}!",
            [1, 2],
            True,
        ),
        ("7 8 9 10 11 12 13 14 15", [5], False),
        ("1 2 3 4 5 6 7 8 9 and so on", [], False),
        (INCONSISTENT_VARIANT, [], False),
        ("They walk altogether on their way there. Yes.", [], False),
        ("name the longest river in asia", [], False),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
    ]
    indexed_cases = [*enumerate(cases), (None, cases[0]), (0, cases[0]), (0, cases[7])]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(n, case[0]) for n, case in indexed_cases]),
        "item_id",
        "key",
        "tokens",
    )
    result = find_contamination(
        docs,
        with_conflicting_columns(make_benchmark_df(spark), "form", "doc_id"),
        matching,
    )
    expected = [
        (n, bool(item_ids), item_ids, reparameterised)
        for n, (_, item_ids, reparameterised) in indexed_cases
    ]
    assert collect_sorted_rows(
        result, "doc_id", "contaminated", "item_ids", "reparameterised"
    ) == sort_rows(expected)


def test_numeric_sequences_do_not_cause_join_explosion(spark):
    rng = random.Random(2)

    def random_numbers(n):
        return ", ".join(str(rng.randrange(1000)) for _ in range(n))

    # With only the template as join key, the numeric table and the lists would produce about 400 million window matches.
    number_lists = [random_numbers(200) for _ in range(20)]
    prompt = "Find the median of these:"
    items = [(0, f"{prompt} {number_lists[0]}"), *enumerate(number_lists[1:], 1)]
    texts = [
        random_numbers(100_000),
        f"{prompt} {random_numbers(200)}",
        f"{random_numbers(50)} {number_lists[3]} {random_numbers(50)}",
        f"{prompt} 1, 2, 3",
    ]
    texts.append(" ".join([*number_lists[4].split()[:20], random_numbers(50)]))
    assert collect_sorted_rows(
        find_contamination(
            make_documents_df(spark, list(enumerate(texts))),
            make_benchmark_df(spark, items),
        )
    ) == [
        (0, False, [], 0, False),
        (1, True, [0], 205, True),
        (2, True, [3], 200, False),
        (3, False, [], 0, False),
        (4, True, [4], 20, False),
    ]


def test_items_with_shared_prompt_match_when_numbers_differ(spark):
    rng = random.Random(4)

    def random_numbers(n):
        return ", ".join(map(str, rng.sample(range(1000), n)))

    # Each prompt's windows cover 12 token positions. Only the long lists are long enough to match on their own.
    median_prompt = "Find the median of these:"
    sum_prompt = "Compute the sum of those:"
    items = [f"{median_prompt} {random_numbers(200)}" for _ in range(2)]
    items += [
        " ".join([sum_prompt, random_numbers(10), *words(rng, 20)]) for _ in range(2)
    ]
    texts = [
        f"{median_prompt} {random_numbers(200)}",
        f"{sum_prompt} {random_numbers(10)}",
        f"{median_prompt} {random_numbers(7)}",
        random_numbers(200),
    ]
    result = find_contamination(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, list(enumerate(items))),
    )
    assert collect_sorted_rows(result) == [
        (0, True, [0, 1], 205, True),
        (1, True, [2, 3], 15, True),
        (2, False, [], 0, False),
        (3, False, [], 0, False),
    ]


def test_common_phrase_does_not_cause_join_explosion(spark):
    # Joining these documents and items on every window would produce 400 million position matches.
    rng = random.Random(3)
    phrase = "which of the following statements is most likely to be true of"
    suffixes = [words(rng, 20) for _ in range(2000)]
    items = [(n, " ".join([phrase, *suffix])) for n, suffix in enumerate(suffixes)]
    texts = [
        items[5][1],
        f"{phrase} {suffixes[9][0]} then",
        " ".join(suffixes[7][:13]),
        " ".join(suffixes[7][:12]),
    ]
    texts += [f"{phrase} life"] * 5000
    result = find_contamination(
        make_documents_df(spark, list(enumerate(texts))),
        make_benchmark_df(spark, items),
    )
    assert collect_sorted_rows(
        result.filter("contaminated"), "doc_id", "item_ids", "n_matched_tokens"
    ) == [
        (
            0,
            [n for n, suffix in enumerate(suffixes) if suffix[0] == suffixes[5][0]],
            32,
        ),
        (
            1,
            [n for n, suffix in enumerate(suffixes) if suffix[0] == suffixes[9][0]],
            13,
        ),
        (2, [7], 13),
    ]


def test_matches_case_variants_short_items_and_multiword_slots(spark):
    template = "{0} pays {2} for {4} pens and {1} pays {3} for {5} pads. How much do {0} and {1} pay?"
    items = [
        (1, template.format("Ann", "Bob", "$5", "$8", 3, 4)),
        (2, "Who wrote Moby Dick?"),
        (3, "Yes."),
        (4, ORIGINAL_QUESTION),
    ]
    cases = {
        template.format("Ann", "Bob", "7 euros", "9 euros", 3, 4): ([1], True),
        template.format(
            "Mary Ann", "Jean-Luc", "5€", "$8", "twenty-five", "one hundred and six"
        ): ([1], True),
        f"So {ORIGINAL_QUESTION.title()}": ([4], False),
        "And WHO wrote moby-dick, then?": ([2], False),
        "Who wrote Hamlet?": ([], False),
        "yes!": ([3], False),
    }
    result = find_contamination(
        make_documents_df(spark, list(enumerate(cases))),
        make_benchmark_df(spark, items),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result, "doc_id", "item_ids", "reparameterised")
    ] == list(cases.values())


def slowly_matches(item, text):
    """Check for a match by brute force, trying every alignment of the item's and text's ``(kind, value)`` tokens."""
    covered = set()
    for shift in range(-len(item), len(text)):
        kind_matches = {
            i
            for i, (kind, _) in enumerate(item)
            if 0 <= i + shift < len(text) and text[i + shift][0] == kind
        }
        positions = {
            start + n
            for start in kind_matches
            if kind_matches >= set(range(start, start + 8))
            for n in range(8)
        }
        slots = [
            (item[i][1], text[i + shift][1])
            for i in positions
            if item[i][0].startswith("<")
        ]
        n_conflicts = len(set(slots)) - min(
            len({old for old, _ in slots}), len({new for _, new in slots})
        )
        if all(old == new for old, new in slots) or (
            len(positions) - len(slots) >= 5 and n_conflicts <= len(slots) / 5
        ):
            covered |= positions
    return len(covered) >= min(13, ceil(len(item) / 2))


def test_random_slot_substitutions_match_reference(spark):
    rng = random.Random(5)
    slot_values = {
        "<name>": ["Ann", "Bo", "Mary Lee", "Jean-Luc"],
        "<number>": ["3", "1,200", "twenty-five", "two hundred"],
        "<amount>": ["$ 5", "7 euros", "twelve km", "9 %"],
    }

    def make_question():
        slots = [
            (kind, rng.choice(slot_values[kind][:2]))
            for kind in rng.choices(list(slot_values), k=rng.randint(3, 8))
        ]
        return [
            token
            for slot in slots
            for token in (*((word, word) for word in words(rng, 2)), slot)
        ]

    def make_variant(item):
        substitutions = {
            token: (token[0], rng.choice(slot_values[token[0]]))
            for token in item
            if token[0] in slot_values
        }
        suffix = item[rng.randrange(6) :]
        return [
            ("x", "x") if rng.random() < 0.04 else substitutions.get(token, token)
            for token in suffix
        ]

    def detokenize(tokens):
        return " ".join(value for _, value in tokens)

    def get_tokenizations(tokens):
        def to_literals(token):
            return [(word, word) for word in token[1].lower().replace("-", " ").split()]

        with_literal_names = [
            part
            for token in tokens
            for part in (to_literals(token) if token[0] == "<name>" else [token])
        ]
        return (
            tokens,
            with_literal_names,
            [part for token in tokens for part in to_literals(token)],
        )

    items = [make_question() for _ in range(8)]
    texts = [
        make_variant(rng.choice(items)) + [("x", "x")] + make_variant(rng.choice(items))
        for _ in range(120)
    ]
    expected = [
        (
            doc_id,
            [
                n
                for n, item in enumerate(items)
                if any(
                    map(
                        slowly_matches, get_tokenizations(item), get_tokenizations(text)
                    )
                )
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    docs, questions = (
        list(enumerate(map(detokenize, sequences))) for sequences in (texts, items)
    )
    result = find_contamination(
        make_documents_df(spark, docs), make_benchmark_df(spark, questions)
    )
    assert collect_sorted_rows(result, "doc_id", "item_ids") == sort_rows(expected)
    assert {len(item_ids) for _, item_ids in expected} == {0, 1, 2}


def test_repetitive_text_yields_one_candidate_per_span_not_per_position_pair(
    spark, monkeypatch
):
    candidate_counts = []
    with_excerpts = decontamination._with_excerpts

    def with_excerpts_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return with_excerpts(candidates, *args)

    monkeypatch.setattr(decontamination, "_with_excerpts", with_excerpts_spy)
    text, item = (
        " ".join(f"x {n}" for n in numbers)
        for numbers in (range(1000, 3000), range(30))
    )
    result = find_contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [(1, item)])
    )
    assert (
        collect_sorted_rows(result) == [(1, True, [1], 60, True)]
        and candidate_counts[0] <= 4000 / 60 + 2
    )


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(1, ORIGINAL_QUESTION), (1, "clean"), (None, None)]),
        "row",
        "key",
    )
    clean_docs = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, ORIGINAL_QUESTION)])
    )
    assert collect_sorted_rows(clean_docs) == [
        (1, "clean", "extra", "extra"),
        (None, None, "extra", "extra"),
    ]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        text
        for (text,) in collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "benchmark"), "text"
        )
    ]
    texts = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert any(flag for _, flag in expected)
    assert collect_sorted_rows(
        contamination_report(spark, sample_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)


def test_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    result = find_contamination(
        make_documents_df(spark, [(1, ORIGINAL_QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result) == [(1, False, [], 0, False)]
