"""Detect benchmark contamination in a corpus, including copies with changed numbers, names and units.

Documents and items are normalized to templates (:mod:`syncline.llm.templates`) and joined on the hashes of
sliding token windows. The windows that a document and an item share at the same offset form an *alignment*.
An alignment is valid if its tokens are equal, not just their hashes, and its slots were substituted consistently:
each value in the item maps to one value in the document. The implementation is pure Spark SQL.

Names are detected by capitalization, so changing a copy's case changes its template. Every text is therefore
also matched *literally*, as lowercase words. A *bare* window contains only placeholders and would match
every table of numbers to every item that lists numbers, so it is only used to extend an alignment.

A common phrase would likewise cause a join explosion between the documents and items that contain it. Candidate
pairs are therefore generated only from an item's *seed* windows. These exclude the windows most often shared with
other items, provided the excluded windows are too few to form a match even when extended by bare windows. This
pruning loses no matches, and non-seed windows still count once a candidate pair is found.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.llm.columns import (
    document_key,
    to_keyed_rows,
    bind_once,
    text_or_empty,
    hash_windows,
)
from syncline.llm.findings import join_findings
from syncline.llm.templates import (
    is_placeholder,
    template_of,
    extract_tokens,
    extract_words,
)
from syncline.operators.keyed import lookup
from syncline.sources.folders import Stage, scratch_space, staged


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Alignments are built from windows of ``window`` tokens and must cover ``min_tokens`` of the item's tokens or
    ``min_share`` of them. An item shorter than a window must match in full, and one with fewer than
    ``min_embedded_tokens``, such as "Yes", must be the entire text. An alignment with changed slots needs
    ``min_literals`` non-slot tokens, and at most ``max_conflict_share`` of its slots may violate the one-to-one
    mapping of values. All thresholds are inclusive.

    Benchmarks with up to ``max_broadcast_windows`` windows (about 50 bytes each) are broadcast.
    Larger ones use a shuffle join, with the same result.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.5
    min_embedded_tokens: int = 3
    min_literals: int = 5
    max_conflict_share: float = 0.2
    max_broadcast_windows: int = 1_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) contained in each document.

    Returns ``doc_id``, ``contaminated``, the sorted ``item_ids``, the ``n_matched_tokens`` of the longest
    match, and ``reparameterised``: whether any match has different slot values from its item. Verbatim copies are
    detected regardless of case, punctuation and whitespace.

    Null and empty texts never match, on either side. Long texts are searched without truncation, using about 200
    bytes of memory per word. A null ``doc_id`` is preserved, and an item with a null id flags a document but is
    omitted from ``item_ids``. Duplicate rows get the same result, and duplicate items count once. Other columns
    are ignored. An empty corpus returns no rows, and an empty benchmark flags no documents.
    """
    joined = join_findings(
        docs.select(document_key().alias("key")),
        _find_contaminated_docs(docs, benchmark, config),
        "left",
    )
    return joined.select(
        "key.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("n_matched_tokens", F.lit(0)).alias("n_matched_tokens"),
        F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return join_findings(
        to_keyed_rows(docs),
        _find_contaminated_docs(docs, benchmark, config),
        "left_anti",
    ).select("row.*")


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per contaminated document ``key``."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with scratch_space(docs.sparkSession) as stage:
        variants = stage(_build_item_variants(benchmark, config))
        candidates = _with_excerpts(
            stage(_find_candidate_alignments(texts, variants, config, stage)),
            texts,
            stage,
        )
        joined = lookup(
            candidates, variants.drop("is_literal", "reach"), ["form"], "inner"
        )
        verified = joined.select(
            "key",
            "form",
            "item_id",
            "n_needed",
            F.inline(F.array(_matched_positions(config))),
        )
        positions = verified.withColumn("place", F.explode("places")).groupBy(
            "key", "form", "item_id", "n_needed"
        )
        matches = positions.agg(
            F.count_distinct("place").alias("n_matched"),
            F.bool_or("changed").alias("changed"),
        )
        matches_by_doc = matches.filter("n_matched >= n_needed").groupBy("key")
        return staged(
            matches_by_doc.agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.max("n_matched").alias("n_matched_tokens"),
                F.bool_or("changed").alias("reparameterised"),
            )
        )


def _build_item_variants(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's variants: literal words, original-case template and lowercase template (no name slots).

    ``firsts`` holds the start positions of a variant's windows, and ``bare_firsts`` those of its bare windows.
    """
    text = F.col("text")
    tokens = F.col("tokens")
    normalized = F.col("kinds")
    tokenizations = (
        (True, extract_words(text)),
        (False, extract_tokens(text)),
        (False, extract_tokens(F.lower(text))),
    )
    rows = F.array(
        *(
            F.struct(F.lit(flag).alias("is_literal"), expr.alias("tokens"))
            for flag, expr in tokenizations
        )
    )
    variants = (
        benchmark.select("item_id", F.inline(rows))
        .distinct()
        .withColumn("kinds", _normalize_tokens(tokens))
    )

    def is_bare(first: Column) -> Column:
        return F.forall(
            _window_positions(first), lambda pos: is_placeholder(normalized[pos])
        )

    n_needed = F.least(
        F.lit(config.min_tokens), F.ceil(config.min_share * F.size(tokens))
    )
    sized = variants.filter(
        (F.col("is_literal") & (F.size(tokens) > 0))
        | F.exists(normalized, is_placeholder)
    ).withColumns(
        {
            "form": F.xxhash64("item_id", "is_literal", tokens),
            "width": F.least(F.size(tokens), F.lit(config.window)),
            "reach": F.pow(2, F.ceil(F.log2(F.size(tokens)))).cast("int"),
            "n_needed": F.greatest(n_needed, F.lit(1)).cast("int"),
        }
    )
    windowed = sized.withColumn(
        "firsts", F.sequence(F.lit(0), F.size(tokens) - F.col("width"))
    )
    return windowed.withColumn("bare_firsts", F.filter("firsts", is_bare))


def _normalize_tokens(tokens: Column) -> Column:
    return F.when(F.col("is_literal"), tokens).otherwise(template_of(tokens))


def _window_positions(first: Column) -> Column:
    return F.sequence(first, first + F.col("width") - 1)


def _find_candidate_alignments(
    texts: DataFrame, variants: DataFrame, config: MatchConfig, stage: Stage
) -> DataFrame:
    """Find candidate positions of each variant (``form``) in each document, as ``offsets`` from a ``start``.

    Positions are grouped into buckets of ``reach`` tokens, so a variant has at most one row per bucket,
    however repetitive the document and item are.
    """
    window_specs = variants.select("is_literal", "width").distinct().collect() or [
        (True, config.window)
    ]
    windows = stage(_build_item_windows(variants, {width for _, width in window_specs}))
    item_hashes = windows.filter("NOT is_bare").select("hash")
    item_hashes = (
        F.broadcast(item_hashes)
        if windows.count() <= config.max_broadcast_windows
        else item_hashes
    )

    def build_window_hashes(is_literal: bool, normalized: Column) -> Column:
        def hash_at_width(tokens: Column, width: int) -> Column:
            may_contain_item = (F.size(tokens) == width) | F.lit(
                width >= config.min_embedded_tokens
            )
            hashes = F.when(may_contain_item, hash_windows(tokens, width)).alias(
                "hashes"
            )
            return F.struct(F.lit(is_literal).alias("is_literal"), hashes)

        return bind_once(
            normalized,
            lambda tokens: F.array(
                *(
                    hash_at_width(tokens, n)
                    for flag, n in window_specs
                    if flag == is_literal
                )
            ),
        )

    tokenizations = {
        True: extract_words(F.col("text")),
        False: bind_once(extract_tokens(F.col("text")), template_of),
    }
    hashed = texts.select(
        "key",
        F.inline(
            F.concat(
                *(
                    build_window_hashes(flag, tokenizations[flag])
                    for flag in dict(window_specs)
                )
            )
        ),
    )
    doc_windows = hashed.select(
        "key", "is_literal", F.posexplode("hashes").alias("position", "hash")
    )
    hits = stage(
        doc_windows.select("key", "position", _window_join_key()).join(
            item_hashes, "hash", "left_semi"
        )
    )
    seed_hits = lookup(
        hits.select("key", "hash").distinct(),
        _select_seed_hashes(windows),
        ["hash"],
        "inner",
    )
    window_matches = lookup(
        seed_hits.select("key", "form").distinct(), windows, ["form"], "inner"
    ).join(hits, ["key", "hash"])
    shift = F.col("position") - F.col("first")
    offset = F.pmod(shift, "reach")
    buckets = window_matches.groupBy(
        "key", "form", "is_literal", "reach", (shift - offset).alias("start")
    )
    return buckets.agg(F.collect_set(offset).alias("offsets"))


def _window_join_key() -> Column:
    return F.xxhash64("hash", "is_literal").alias("hash")


def _build_item_windows(variants: DataFrame, widths: set[int]) -> DataFrame:
    """Explode variants into windows, each with its ``first`` position, ``width``, ``hash`` and ``is_bare`` flag."""
    hashes = F.coalesce(
        *(F.when(F.col("width") == n, hash_windows(F.col("kinds"), n)) for n in widths)
    )
    windows = variants.select("*", F.posexplode(hashes).alias("first", "hash"))
    is_bare = F.array_contains("bare_firsts", F.col("first")).alias("is_bare")
    return windows.select(
        "form",
        "is_literal",
        "reach",
        "n_needed",
        "width",
        "first",
        _window_join_key(),
        is_bare,
    )


def _select_seed_hashes(windows: DataFrame) -> DataFrame:
    """Select (``form``, ``hash``) seeds such that every match of a variant contains at least one of its seeds.

    A position's frequency is that of the most frequent window covering it. Positions in bare windows can match
    without a shared hash, so their frequency is treated as infinite. Windows more frequent than the ``n_needed``-th
    most frequent position therefore cover too few positions to match, even combined with all bare windows.
    """
    counts = windows.groupBy("hash").agg(F.count_distinct("form").alias("n_forms"))
    with_counts = lookup(windows, counts, ["hash"], "inner")
    frequency = F.max(
        F.when(F.col("is_bare"), float("inf")).otherwise(F.col("n_forms"))
    )
    positions = with_counts.withColumn(
        "place", F.explode(_window_positions(F.col("first")))
    )
    positions = positions.groupBy("form", "n_needed", "place").agg(
        frequency.alias("n_forms")
    )
    threshold = F.try_element_at(
        F.sort_array(F.collect_list("n_forms"), asc=False), "n_needed"
    )
    thresholds = positions.groupBy("form", "n_needed").agg(threshold.alias("max_forms"))
    return (
        with_counts.join(thresholds, "form")
        .filter("n_forms <= max_forms")
        .select("form", "hash")
        .distinct()
    )


def _with_excerpts(meetings: DataFrame, texts: DataFrame, stage: Stage) -> DataFrame:
    """Add the document tokens each candidate can cover, both raw (``found``) and normalized (``found_kinds``)."""
    text = F.col("text")
    range_cols = ["is_literal", "start", "reach"]

    def extract_excerpts(tokenizations: Column) -> Column:
        def with_tokens(excerpt: Column) -> Column:
            positions = F.sequence(
                excerpt["start"], excerpt["start"] + 2 * excerpt["reach"]
            )
            tokens = tokenizations[excerpt["is_literal"].cast("int")]
            return excerpt.withField(
                "found", F.transform(positions, lambda pos: F.get(tokens, pos))
            )

        return F.transform(F.arrays_zip(*range_cols), with_tokens)

    ranges = meetings.groupBy("key").agg(
        F.collect_set(F.struct(*range_cols)).alias("asked")
    )
    candidate_docs = join_findings(
        texts,
        stage(ranges.select("key", *(f"asked.{name}" for name in range_cols))),
        "inner",
    )
    excerpts = candidate_docs.select(
        "key",
        F.inline(
            bind_once(
                F.array(extract_tokens(text), extract_words(text)), extract_excerpts
            )
        ),
    ).distinct()
    return meetings.join(
        excerpts.withColumn("found_kinds", _normalize_tokens(F.col("found"))),
        ["key", *range_cols],
    )


def _matched_positions(config: MatchConfig) -> Column:
    """Return the positions (``places``) of a candidate's valid alignments, and whether any has ``changed`` slots.

    Slots are checked both with and without the bare-window extension, so that unrelated values after a copied
    list cannot cause a false negative.
    """

    def check_alignments(offset: Column) -> Column:
        def token_matches(pos: Column) -> Column:
            return F.col("kinds")[pos].eqNullSafe(F.col("found_kinds")[offset + pos])

        def with_extension(matched: Column) -> Column:
            bare_positions = F.filter(
                F.array_distinct(
                    F.flatten(F.transform("bare_firsts", _window_positions))
                ),
                token_matches,
            )
            return F.array(
                matched,
                F.when(
                    F.size(matched) > 0, F.array_union(matched, bare_positions)
                ).otherwise(matched),
            )

        windows = F.transform(
            F.array_except("firsts", "bare_firsts"), _window_positions
        )
        matched = F.array_distinct(
            F.flatten(F.filter(windows, lambda window: F.forall(window, token_matches)))
        )
        return F.transform(
            bind_once(matched, with_extension),
            lambda positions: _check_slots(positions, offset, config),
        )

    def merge_alignments(valid_alignments: Column) -> Column:
        positions = F.array_distinct(F.flatten(valid_alignments["places"])).alias(
            "places"
        )
        return F.struct(
            positions,
            F.array_contains(valid_alignments["changed"], True).alias("changed"),
        )

    return bind_once(
        F.filter(
            F.flatten(F.transform("offsets", check_alignments)),
            lambda alignment: alignment["passes"],
        ),
        merge_alignments,
    )


def _check_slots(positions: Column, offset: Column, config: MatchConfig) -> Column:
    """Validate an alignment's slot values, returning its ``places`` with ``changed`` and ``passes`` flags."""

    def check(slots: Column) -> Column:
        item_values = F.transform(slots, lambda pos: F.lower(F.col("tokens")[pos]))
        doc_values = F.transform(
            slots, lambda pos: F.lower(F.col("found")[offset + pos])
        )
        pairs = F.zip_with(
            item_values, doc_values, lambda old, new: F.concat_ws("\n", old, new)
        )
        n_item_values, n_doc_values, n_pairs = (
            F.size(F.array_distinct(values))
            for values in (item_values, doc_values, pairs)
        )
        is_consistent = n_pairs - F.least(
            n_item_values, n_doc_values
        ) <= config.max_conflict_share * F.size(slots)
        has_enough_literals = F.size(positions) - F.size(slots) >= config.min_literals
        is_valid = (item_values == doc_values) | (has_enough_literals & is_consistent)
        return F.struct(
            positions.alias("places"),
            (item_values != doc_values).alias("changed"),
            is_valid.alias("passes"),
        )

    return bind_once(
        F.filter(positions, lambda pos: is_placeholder(F.col("kinds")[pos])), check
    )
