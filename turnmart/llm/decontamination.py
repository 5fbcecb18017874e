"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Slide a window of each item's size over the documents word by word and compute its SimHash. A
   document shorter than an item is a single window, as if padded with unrelated words.
2. Use multi-index hashing (Norouzi et al., 2012) to find every item of the window's size whose
   SimHash is within the Hamming radius. At least one bit block must then differ by at most
   ``radius // blocks`` bits, so each item is indexed under all such block values.
3. Verify each candidate by computing the exact weighted shingle similarity.

Similarity is the weight of the shared shingles divided by the larger of the window's and the item's
total weights. A shingle has weight 1, or less if it occurs in several items, as question
boilerplate does. Similarity is therefore bounded by the fraction of a window's shingles that occur
anywhere in the benchmark. Windows where that fraction is too low cannot pass step 3 and are pruned
before fingerprinting.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    ln,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
    zeroifnull,
)

from turnmart.llm.corpus import pack_with_identity, identity, text_or_empty
from turnmart.llm.shingles import (
    PackedBitCounter,
    find_all_matches,
    shingle_starts,
    shingle_words,
)
from turnmart.operators.joins import broadcast_if_small, split_by_bloom_filter
from turnmart.runtime import materialize

WORD = r"[\p{L}\p{M}\p{N}]+"

_SEGMENT_KEYS = ["identity", "size_class", "origin"]
_PAIR_KEYS = [*_SEGMENT_KEYS, "item", "size"]
_SIZE_CLASS_SPREAD = 8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakMatchConfig:
    """Settings that determine when a document window matches a benchmark item.

    At a similarity of 0.8, the Hamming distance between fingerprints averages 13 and exceeds 17
    for 10% of pairs; at 0.9, it exceeds 17 for 0.3%. Exact copies have a distance of 0.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("The least similarity must be above 0 and at most 1")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return the best window for each matching pair of document ``identity`` and ``item_id``.

    The best window is the most similar one, with ties broken by earliest position. It is described
    by ``first_word`` (zero-based), ``n_shingles``, Hamming ``distance`` and ``similarity``. Case,
    punctuation and whitespace are ignored. Documents and items are deduplicated. An item with no
    words matches nothing, and one shorter than a shingle only matches documents that consist of
    exactly its words.
    """
    item_shingles = materialize(_count_item_shingles(benchmark, config))
    weight = (1 / (1 + ln(count("*")))).alias("weight")
    weights = broadcast_if_small(
        materialize(item_shingles.groupBy("shingle").agg(weight))
    )
    # Safe to collect: the number of distinct sizes is bounded by the longest item's word count.
    sizes = sorted(
        size for (size,) in item_shingles.select("size").distinct().collect()
    ) or [1]
    bit_counter = PackedBitCounter(2 * sizes[-1])
    items = materialize(
        _compute_item_fingerprints(item_shingles.join(weights, "shingle"), bit_counter)
    )

    size_classes = _group_size_classes(sizes)
    segments = materialize(
        _find_candidate_segments(documents, weights, size_classes, config)
    )
    windows = _compute_window_fingerprints(
        segments, weights, size_classes, bit_counter, config
    )
    candidates = materialize(_join_within_radius(windows, items, config))
    verified = (
        _compute_similarities(
            _collect_shingle_positions(candidates, segments),
            items,
            item_shingles,
            weights,
        )
        .filter(col("similarity") >= config.min_similarity)
        .join(candidates, [*_PAIR_KEYS, "start"])
    )
    first_word = col("origin") + col("start")
    match = struct(
        first_word.alias("first_word"),
        col("size").alias("n_shingles"),
        "distance",
        "similarity",
    )
    group_keys = ("identity", "item_id")
    return (
        verified.groupBy(*group_keys)
        .agg(_best_match(match))
        .select(*group_keys, "best.*")
    )


def flag_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag and number of matched items.

    ``similarity`` (0 if clean), ``item_id`` and ``first_word`` (null if clean) describe the best
    match, with ties broken by earliest position.
    """
    match = struct("similarity", "first_word", "item_id")
    leaks_by_document = find_leaks(documents, benchmark, config).groupBy("identity")
    leak_summary = leaks_by_document.agg(count("*").alias("n"), _best_match(match))
    return (
        pack_with_identity(documents)
        .join(leak_summary, "identity", "left")
        .select(
            "identity.doc_id",
            col("n").isNotNull().alias("contaminated"),
            zeroifnull("n").alias("n_items"),
            zeroifnull("best.similarity").alias("similarity"),
            "best.item_id",
            "best.first_word",
        )
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakMatchConfig = LeakMatchConfig(),
) -> DataFrame:
    """Return the rows that contain no benchmark item, preserving duplicates and all columns."""
    contaminated_keys = materialize(
        find_leaks(documents, benchmark, config).select("identity").distinct()
    )
    clean = pack_with_identity(documents).join(
        broadcast_if_small(contaminated_keys), "identity", "anti"
    )
    return clean.select("row.*")


def _best_match(match: Column) -> Column:
    return min_by(match, struct(-col("similarity"), match)).alias("best")


def _words() -> Column:
    # Uppercasing, unlike lowercasing, also case-folds letters such as sharp s and final sigma.
    return find_all_matches(upper(text_or_empty()), WORD).alias("words")


def _hash_shingle(start: Column, config: LeakMatchConfig) -> Column:
    return xxhash64(*shingle_words("words", start, config.shingle_words))


def _explode_shingles(df: DataFrame, config: LeakMatchConfig) -> DataFrame:
    exploded = df.withColumn(
        "start", explode(shingle_starts("words", config.shingle_words))
    )
    return exploded.withColumn("shingle", _hash_shingle(col("start"), config))


def _count_item_shingles(benchmark: DataFrame, config: LeakMatchConfig) -> DataFrame:
    """Count occurrences of each ``shingle`` per ``item``; ``size`` is the item's shingle total."""
    texts = benchmark.select("item_id", "text").distinct()
    items = texts.select("item_id", xxhash64("item_id", "text").alias("item"), _words())
    size = greatest(F.size("words") - config.shingle_words + 1, lit(1))
    return (
        _explode_shingles(items.filter(F.size("words") > 0), config)
        .groupBy("item", "item_id", size.alias("size"), "shingle")
        .agg(count("*").alias("in_item"))
    )


def _compute_item_fingerprints(
    item_shingles: DataFrame, bit_counter: PackedBitCounter
) -> DataFrame:
    bit_counts = [
        F.sum(packed_bits * col("in_item"))
        for packed_bits in bit_counter.ballots("shingle").values()
    ]
    return item_shingles.groupBy("item", "item_id", "size").agg(
        bit_counter.majority(bit_counts, col("size")).alias("item_fingerprint"),
        F.sum(col("weight") * col("in_item")).alias("item_weight"),
    )


def _group_size_classes(sizes: list[int]) -> list[list[int]]:
    """Bucket ascending sizes into size classes so that long items do not slow down short ones."""
    size_classes: list[list[int]] = []
    for size in sizes:
        if not size_classes or size > _SIZE_CLASS_SPREAD * size_classes[-1][0]:
            size_classes.append([])
        size_classes[-1].append(size)
    return size_classes


def _find_candidate_segments(
    documents: DataFrame,
    weights: DataFrame,
    size_classes: list[list[int]],
    config: LeakMatchConfig,
) -> DataFrame:
    """Return the ``shingles`` of each document segment that could contain a matching window.

    The segments of a ``size_class`` are twice as long as its longest item and overlap by half. A
    window is assigned to the segment whose first half contains its start.
    """
    min_size, stride = (
        get(lit([sizes[i] for sizes in size_classes]), "size_class") for i in (0, -1)
    )
    texts = documents.select(struct(*identity()).alias("identity"), "text")
    # The Bloom prefilter avoids shuffling all corpus shingles, even if the benchmark is large.
    prefiltered, _ = split_by_bloom_filter(
        _explode_shingles(texts.select("identity", _words()), config),
        weights[["shingle"]],
    )
    matched_shingles = prefiltered.join(weights, "shingle", "semi")
    segment_start = col("start") - col("start") % stride
    candidates = materialize(
        matched_shingles.withColumn(
            "size_class", explode(lit(list(range(len(size_classes)))))
        )
        .withColumn("origin", explode(array(segment_start, segment_start - stride)))
        .filter(col("origin") >= 0)
        .groupBy(*_SEGMENT_KEYS)
        .count()
        .filter(_can_reach_min_similarity(col("count"), min_size, config))
        .groupBy("identity")
        .agg(collect_list(struct("size_class", "origin")).alias("origins"))
    )
    last_start = least(
        col("origin") + 2 * stride - 1, F.size("words") - config.shingle_words
    )
    starts = sequence("origin", greatest(last_start, "origin"))
    shingles = transform(starts, lambda start: _hash_shingle(start, config))
    return (
        texts.join(broadcast_if_small(candidates), "identity")
        .select("identity", "origins", _words())
        .select("identity", "words", inline("origins"))
        .select(*_SEGMENT_KEYS, shingles.alias("shingles"))
        .dropDuplicates(_SEGMENT_KEYS)
    )


def _can_reach_min_similarity(
    n_matched: Column, size: Column, config: LeakMatchConfig
) -> Column:
    return n_matched >= size * (config.min_similarity - _ROUNDING_TOLERANCE)


def _compute_window_fingerprints(
    segments: DataFrame,
    weights: DataFrame,
    size_classes: list[list[int]],
    bit_counter: PackedBitCounter,
    config: LeakMatchConfig,
) -> DataFrame:
    """Compute a ``fingerprint`` per window (``start``, ``size``) from prefix sums of bit counts."""
    increments = {
        "known": col("weight").isNotNull().cast("long"),
        **bit_counter.ballots("shingle"),
    }
    preceding_rows = Window.partitionBy(*_SEGMENT_KEYS).orderBy("place")
    preceding_rows = preceding_rows.rowsBetween(Window.unboundedPreceding, -1)
    sum_cols = (
        zeroifnull(F.sum(value).over(preceding_rows)).alias(name)
        for name, value in increments.items()
    )
    # Append a sentinel so that the last prefix sum covers the whole segment.
    indexed_shingles = posexplode(array_append("shingles", lit(0).cast("long")))
    prefix_sums = (
        segments.repartition(*_SEGMENT_KEYS)
        .select(*_SEGMENT_KEYS, indexed_shingles.alias("place", "shingle"))
        .join(weights, "shingle", "left")
        .select(*_SEGMENT_KEYS, struct("place", *sum_cols).alias("sums"))
        .groupBy(*_SEGMENT_KEYS)
        .agg(sort_array(collect_list("sums")).alias("sums"))
    )

    segment_length = F.size("sums") - 1
    window_length = least("size", segment_length)

    def sum_over_window(name: str) -> Column:
        end = col("start") + window_length
        return get("sums", end)[name] - get("sums", "start")[name]

    n_matched = element_at("sums", -1)["known"]
    sizes = get(lit(size_classes), "size_class")
    is_first_segment = col("origin") == 0
    eligible_sizes = F.filter(
        sizes,
        lambda n: _can_reach_min_similarity(n_matched, n, config)
        & (is_first_segment | (n <= segment_length)),
    )
    last_start = least(element_at(sizes, -1) - 1, segment_length - window_length)
    # Keep this non-nullable. Otherwise Spark duplicates the expression in a filter, making the
    # generated loop too large to compile.
    fingerprint = zeroifnull(
        bit_counter.majority(
            list(map(sum_over_window, bit_counter.names)), window_length
        )
    )
    return (
        prefix_sums.withColumn("sizes", eligible_sizes)
        .withColumn("size", explode_outer("sizes"))
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .filter(
            _can_reach_min_similarity(sum_over_window("known"), col("size"), config)
        )
        .select(*_SEGMENT_KEYS, "start", "size", fingerprint.alias("fingerprint"))
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, config: LeakMatchConfig
) -> DataFrame:
    """Join windows to items of the same size within the Hamming radius, adding ``distance``."""
    blocks = [range(block, 64, config.blocks) for block in range(config.blocks)]

    def to_bitmask_literal(positions: tuple[int, ...] | range) -> str:
        return f"{sum(-(1 << 63) if position == 63 else 1 << position for position in positions)}L"

    def explode_probe_keys(
        df: DataFrame, fingerprint_col: str, max_flips: int
    ) -> DataFrame:
        variants = ", ".join(
            f"struct({to_bitmask_literal(block)} AS mask, {to_bitmask_literal(flipped)} AS flipped)"
            for block in blocks
            for n in range(max_flips + 1)
            for flipped in combinations(block, n)
        )
        block_value = (
            col(fingerprint_col).bitwiseAND(col("mask")).bitwiseXOR(col("flipped"))
        )
        return df.select("*", inline(expr(f"array({variants})"))).select(
            *df.columns, xxhash64("size", "mask", block_value).alias("probe")
        )

    item_fingerprints = items.select("item", "size", "item_fingerprint")
    index = explode_probe_keys(
        item_fingerprints, "item_fingerprint", config.radius // config.blocks
    ).drop("size")
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    return (
        explode_probe_keys(windows, "fingerprint", 0)
        .join(broadcast_if_small(index), "probe")
        .filter(distance <= config.radius)
        .select(*_PAIR_KEYS, "start", distance.alias("distance"))
        .distinct()
    )


def _collect_shingle_positions(candidates: DataFrame, segments: DataFrame) -> DataFrame:
    """Collect each shingle's positions within an item's candidate windows into ``places``.

    ``first`` and ``last`` are the start offsets of the earliest and latest candidate windows.
    """
    first, last = col("first"), col("last")
    indexed_shingles = posexplode(
        F.slice("shingles", first + 1, last - first + col("size"))
    )
    return (
        candidates.groupBy(*_PAIR_KEYS)
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .join(segments, _SEGMENT_KEYS)
        .select(*_PAIR_KEYS, first, last, indexed_shingles.alias("step", "shingle"))
        .groupBy(*_PAIR_KEYS, first, last, "shingle")
        .agg(sort_array(collect_list(first + col("step"))).alias("places"))
    )


def _compute_similarities(
    shingle_positions: DataFrame,
    items: DataFrame,
    item_shingles: DataFrame,
    weights: DataFrame,
) -> DataFrame:
    """Compute the exact ``similarity`` of each covered window, in time linear in the item's size.

    Each shingle occurrence emits deltas as it enters and leaves the sliding window. In between, it
    counts as shared while the window has fewer earlier occurrences of it than the item has in
    total. Running sums of the deltas give each window's shared weight and its ``discount``, which
    is its size minus its total weight.
    """

    def make_delta(start: Column, present_delta: int, shared_delta: int) -> Column:
        amounts = {
            "discount": present_delta * (1 - weight),
            "shared": shared_delta * weight,
        }
        return struct(
            start.alias("start"),
            *(amount.alias(name) for name, amount in amounts.items()),
        )

    weight = coalesce("weight", lit(1.0))
    position = col("place")
    present_from = greatest("first", position - col("size") + 1)
    shared_from = greatest(
        present_from, get("places", col("repeat") - zeroifnull("in_item")) + 1
    )
    deltas = array(
        make_delta(present_from, 1, 0),
        make_delta(shared_from, 0, 1),
        make_delta(position + 1, -1, -1),
    )
    shingle_counts = broadcast_if_small(
        item_shingles.select("item", "shingle", "in_item")
    )
    sum_cols = ("discount", "shared")
    running_window = Window.partitionBy(*_PAIR_KEYS).orderBy("start")
    max_weight = greatest(col("size") - col("discount"), "item_weight")
    return (
        shingle_positions.join(weights, "shingle", "left")
        .join(shingle_counts, ["item", "shingle"], "left")
        .select("*", posexplode("places").alias("repeat", "place"))
        .select(*_PAIR_KEYS, "last", inline(deltas))
        .filter(col("start") <= col("last"))
        .groupBy(*_PAIR_KEYS, "start")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns({name: F.sum(name).over(running_window) for name in sum_cols})
        .join(broadcast_if_small(items), ["item", "size"])
        .withColumn("similarity", F.round(col("shared") / max_weight, 9))
    )
