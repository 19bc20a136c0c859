"""Near-duplicate detection using bottom-k sketches.

A document's sketch is the k smallest hashes of its word shingles, under one hash function (Broder,
"On the resemblance and containment of documents", 1997).

1. Link documents with identical shingle sets and keep one representative of each set.
2. Filter out sketches with too few shared runs of consecutive values to have a match. In a large
   corpus almost every shingle recurs, but such runs recur only among similar texts.
3. Build posting lists of sketch values with prefix filtering. Similar sketches share enough values
   to collide even after each drops its most frequent ones, so boilerplate is not indexed.
4. Count pair overlaps in short posting lists and estimate each pair's similarity from the sketch of
   its union. Long lists are never expanded into pairs: they become candidate groups directly.
5. Partition groups into tiles of bounded size and verify links on the full shingle sets. Documents
   that are already connected are not compared, so the cost of a huge group of near-duplicates is
   roughly linear in its size.
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.batches import (
    to_list_array,
    select_id_and_text,
    map_batches,
    lengths_to_offsets,
    sorted_unique,
    expand_ranges,
)
from daybook.llm.words import hash_strings, split_words
from daybook.operators.components import connected_components
from daybook.operators.joins import broadcast_if_small, lookup_join
from daybook.session import Materializer, materialize, scratch_tables

MAX_RUN_LENGTH = 4
SHORT_LIST = 32
TILE_CHARACTERS = 4_000_000
TILE_DOCUMENTS = 500
# Index enough of each sketch that similar ones collide once per this many required shared values.
_VALUES_PER_COLLISION = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, weight long, fingerprint binary, sketch array<long>"
)


class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Sketches of small sets are exact. For large sets, the false negative rate is at most
    ``miss_probability`` for pairs exactly at ``threshold``, and much lower for more similar pairs.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        sketch_size: int = 128,
        miss_probability: float = 1e-6,
    ):
        self.shingle_words = shingle_words
        self.sketch_size = sketch_size
        # Use a fraction to avoid rounding errors for pairs exactly at the threshold.
        self.ratio = ratio = Fraction(threshold).limit_denominator(10_000)
        binomial_cdf = accumulate(
            math.comb(sketch_size, shared)
            * ratio**shared
            * (1 - ratio) ** (sketch_size - shared)
            for shared in range(sketch_size)
        )
        # High-probability lower bounds on the values and runs a matching pair shares in a full
        # sketch of its union. Each of the two filters gets half of the false negative budget.
        miss_budget = miss_probability / 2
        self.least_shared = max(sum(prob <= miss_budget for prob in binomial_cdf), 1)
        lengths = (n for n in range(1, MAX_RUN_LENGTH + 1) if n * (1 - ratio) < 1)
        self.run_length = max(lengths, default=1)
        run_probs = _shared_run_probabilities(
            sketch_size, self.run_length, float(ratio)
        )
        self.least_runs = int(np.count_nonzero(run_probs.cumsum() <= miss_budget))

    def required(self, sketch: Column) -> Column:
        """Return the minimum number of a sketch's values that a matching pair must share."""
        exact_min = F.ceil(
            F.size(sketch) * self.ratio.numerator / self.ratio.denominator
        )
        return F.least(exact_min, F.lit(self.least_shared)).cast("int")

    def required_runs(self, size: Column) -> Column:
        """Return the minimum number of runs a matching pair must share for a sketch of ``size``.

        Treated as circular, the union has one run starting at each value, and a value present in
        only one of the two sets breaks at most ``run_length`` runs.
        """
        intact_ratio = 1 - self.run_length * (1 - self.ratio)
        return F.least(
            F.ceil(size * intact_ratio.numerator / intact_ratio.denominator),
            F.lit(self.least_runs),
        )


def _shared_run_probabilities(
    num_values: int, length: int, match_prob: float
) -> np.ndarray:
    """Return the distribution of the shared run count if values are shared with ``match_prob``."""
    # The row index is the number of trailing shared values so far, capped at length - 1.
    probs = np.zeros((length, num_values + 1))
    probs[0, 0] = 1
    for _ in range(num_values):
        next_probs = np.vstack(
            [(1 - match_prob) * probs.sum(axis=0), match_prob * probs[:-1]]
        )
        next_probs[-1, 1:] += match_prob * probs[-1, :-1]
        probs = next_probs
    return probs.sum(axis=0)


def near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Text is split on ASCII whitespace, with A-Z lowercased; a text shorter than the shingle width
    has one shingle. Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id in its component) and ``kept`` (whether it has that id).

    Texts that are null or have no words have no shingles and match nothing. Rows that share an id
    are treated as one document, which can match through any of its texts. Rows with a null id are
    not compared: they have no component and are kept. Empty input produces empty output.
    """
    texts = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession, "near-duplicates") as store:
        sketches = map_batches(
            texts, lambda batch: _compute_sketches(batch, resemblance), _SKETCH_SCHEMA
        )
        sketches = store(sketches.withColumn("row", F.monotonically_increasing_id()))
        valid = sketches.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        exact_duplicates = store(_find_exact_duplicates(valid))
        deduplicated = valid.join(
            broadcast_if_small(exact_duplicates.select("row")), "row", "left_anti"
        )
        candidates = _filter_by_shared_runs(deduplicated, resemblance, store)
        members = _candidate_groups(candidates, resemblance, store)
        components = _verified(
            members, texts, exact_duplicates.select("a", "b"), resemblance, store
        )
        component = F.coalesce("component", "doc_id")
        labelled = sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(labelled, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Ties on id are broken by the text that sorts first. All rows with a null id are kept.
    """
    components = near_duplicates(documents, resemblance).filter(
        F.col("doc_id").isNotNull()
    )
    dropped_ids = components.filter(~F.col("kept")).select("doc_id")
    duplicate_ids = (
        components.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    unique_docs = documents.join(
        broadcast_if_small(dropped_ids.unionByName(duplicate_ids)),
        "doc_id",
        "left_anti",
    )
    if duplicate_ids.isEmpty():
        return unique_docs.to(documents.schema)
    rows = documents.select(
        "doc_id", F.struct("text").alias("order"), F.struct("*").alias("row")
    )
    duplicate_rows = rows.join(broadcast_if_small(duplicate_ids), "doc_id")
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.min_by("row", "order").alias("row")
    )
    return deduplicated.select("row.*").unionByName(unique_docs)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    word_counts = words.counts()
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    text_indices, starts = expand_ranges(
        words.offsets[:-1], words.offsets[:-1] + shingle_counts
    )
    shingle_hashes = word_hashes[starts]
    ends = words.offsets[1:][text_indices]
    for offset in range(1, width):
        next_hashes = shingle_hashes * _HASH_MULTIPLIER + word_hashes.take(
            starts + offset, mode="clip"
        )
        shingle_hashes = np.where(starts + offset < ends, next_hashes, shingle_hashes)
    hashes_per_text = np.split(
        shingle_hashes.view(np.int64), lengths_to_offsets(shingle_counts)[1:-1]
    )
    return [sorted_unique(hashes) for hashes in hashes_per_text]


def _compute_sketches(
    batch: pa.RecordBatch, resemblance: SimilarityConfig
) -> pa.RecordBatch:
    hash_sets = shingle_sets(batch["text"], resemblance.shingle_words)
    sketches = [shingles[: resemblance.sketch_size] for shingles in hash_sets]
    text_lengths = pc.utf8_length(batch["text"]).to_numpy().astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in hash_sets],
            "weight": text_lengths.clip(
                TILE_CHARACTERS // TILE_DOCUMENTS, TILE_CHARACTERS // 2
            ),
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in hash_sets],
            "sketch": to_list_array(
                [len(sketch) for sketch in sketches], np.concatenate(sketches)
            ),
        }
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return each duplicate shingle set's ``row``, its id ``a`` and its representative's ``b``."""
    rows = sketches.select("fingerprint", "doc_id", "row")
    representatives = rows.groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies")
    )
    matched = lookup_join(
        rows, representatives.filter(F.col("copies") > 1), "fingerprint"
    )
    duplicates = matched.filter(F.col("row") != F.col("first.row"))
    return duplicates.select(
        "row", F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")
    )


def _filter_by_shared_runs(
    sketches: DataFrame, resemblance: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Keep sketches that share enough runs for one match, counted across all other sketches.

    Runs are only counted, never collected or joined on, so a very frequent run costs no more than
    any other.
    """
    sketch = F.col("sketch")
    run_values = (
        sketch[(F.col("at") + n) % F.size(sketch)]
        for n in range(resemblance.run_length)
    )
    run_starts = sketches.select(
        "row", "sketch", F.posexplode(sketch).alias("at", "value")
    )
    run_counts = run_starts.groupBy(F.xxhash64(*run_values)).agg(
        F.count("*").alias("holders"), F.min("row").alias("row")
    )
    unshared_counts = run_counts.filter(F.col("holders") == 1).groupBy("row").count()
    size = F.least("n_shingles", F.lit(resemblance.sketch_size))
    has_enough_runs = size - F.zeroifnull("count") >= resemblance.required_runs(size)
    candidate_rows = store(
        sketches.join(unshared_counts, "row", "left")
        .filter(has_enough_runs)
        .select("row")
    )
    return store(sketches.join(broadcast_if_small(candidate_rows), "row", "left_semi"))


def _candidate_groups(
    sketches: DataFrame, resemblance: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``weight`` such that every candidate pair shares a group.

    The group id is the smallest row id in a posting list, so the many lists produced by one cluster
    of near-duplicates collapse into the same group.
    """
    postings = store(_prefix_filter_postings(sketches, resemblance, store))
    list_stats = postings.groupBy("value").agg(
        F.count("*").alias("size"), F.min("row").alias("group")
    )
    shared_postings = store(
        postings.join(store(list_stats.filter(F.col("size") > 1)), "value")
    )
    is_short = F.col("size") <= SHORT_LIST
    pairs = _filter_by_estimated_similarity(
        store(_overlapping_pairs(shared_postings.filter(is_short))),
        sketches,
        resemblance,
    )
    members = pairs.select("group", F.explode(F.array("a", "b")).alias("row"))
    members = members.unionByName(
        shared_postings.filter(~is_short).select("group", "row")
    ).distinct()
    return store(
        members.join(sketches.select("row", "doc_id", "weight"), "row").drop("row")
    )


def _prefix_filter_postings(
    sketches: DataFrame, resemblance: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Build postings of sketch values, dropping unshared ones and as many frequent ones as is safe.

    All sketches use the same global ordering, so the ``meetings`` rarest values shared by a
    matching pair are retained in both.
    """
    postings = sketches.select(
        "row", resemblance.required(F.col("sketch")).alias("due"), "sketch"
    )
    postings = postings.select("row", "due", F.explode("sketch").alias("value"))
    shared_counts = store(postings.groupBy("value").count().filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("row").orderBy(F.desc("count"), "value")
    min_collisions = F.ceil(F.col("due") / _VALUES_PER_COLLISION).cast("int")
    return (
        postings.join(shared_counts, "value")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") > F.col("due") - min_collisions)
        .select("value", "row", min_collisions.alias("meetings"))
    )


def _overlapping_pairs(postings: DataFrame) -> DataFrame:
    """Return row pairs ``a < b`` that co-occur in enough short posting lists, with a ``group``."""
    entry = F.struct("row", "meetings")
    posting_lists = postings.groupBy("value").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    exploded = (
        posting_lists.groupBy("entries")
        .count()
        .select("*", F.posexplode("entries").alias("at", "a"))
    )
    later_entries = F.slice("entries", F.col("at") + 2, SHORT_LIST)
    return (
        exploded.select(
            "*",
            F.col("entries")[0]["row"].alias("group"),
            F.explode(later_entries).alias("b"),
        )
        .groupBy(F.col("a.row").alias("first"), F.col("b.row").alias("second"))
        .agg(
            F.min("group").alias("group"),
            (F.sum("count") >= F.min(F.least("a.meetings", "b.meetings"))).alias(
                "enough"
            ),
        )
        .filter("enough")
        .select("group", F.col("first").alias("a"), F.col("second").alias("b"))
    )


def _filter_by_estimated_similarity(
    pairs: DataFrame, sketches: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep pairs that share enough of their union's sketch to warrant an exact comparison."""
    candidate_rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    candidates = sketches.select("row", "sketch").join(
        broadcast_if_small(candidate_rows), "row", "left_semi"
    )
    sketch_pairs = pairs.join(candidates.toDF("a", "of_a"), "a").join(
        candidates.toDF("b", "of_b"), "b"
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("of_a", "of_b")), 1, resemblance.sketch_size
    )
    num_shared = F.size(
        F.array_intersect(union_sketch, F.array_intersect("of_a", "of_b"))
    )
    return sketch_pairs.filter(num_shared >= resemblance.required(union_sketch)).select(
        "group", "a", "b"
    )


def _verified(
    members: DataFrame,
    texts: DataFrame,
    links: DataFrame,
    resemblance: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Compute each ``doc_id``'s ``component`` from ``links`` and all verified matches in groups.

    A group that spans several tiles is hash-partitioned twice with different seeds, which connects
    most of it. Members outside its largest component are then compared with the whole group.
    """
    member_ids = broadcast_if_small(members.select("doc_id"))
    texts = store(texts.join(member_ids, "doc_id", "left_semi").distinct())

    def verify_links(tiles: DataFrame) -> DataFrame:
        by_tile = tiles.join(texts, "doc_id").groupBy("group", "down", "across")
        return store(
            by_tile.applyInArrow(
                lambda tile: _link_tile(tile, resemblance), "a long, b long"
            )
        )

    def compute_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges).withColumnRenamed("node", "doc_id")

    members = store(lookup_join(members, _count_tiles(members, "parts"), "group"))
    replicated = members.withColumn("down", _explode_range(F.least("parts", F.lit(2))))
    tiles = replicated.withColumns(
        {
            "across": _hash_bucket("parts", "down"),
            "component": F.col("doc_id"),
            "probe": F.lit(True),
        }
    )
    links = links.unionByName(verify_links(tiles))
    components = compute_components(links)

    multi_tile_members = members.filter(F.col("parts") > 1)
    if multi_tile_members.isEmpty():
        return components
    labelled = multi_tile_members.join(components, "doc_id", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    new_links = verify_links(_build_comparison_tiles(labelled, store))
    if new_links.isEmpty():
        return components
    return compute_components(components.toDF("a", "b").unionByName(new_links))


def _build_comparison_tiles(members: DataFrame, store: Materializer) -> DataFrame:
    """Tile each group: members outside its largest component (``down``) by all (``across``)."""
    component_sizes = members.groupBy("group", "component").count()
    largest = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    not_in_largest = F.col("component") != F.col("largest.component")
    probe_members = store(
        lookup_join(members, largest, "group").filter(not_in_largest).drop("largest")
    )
    grid_heights = store(_count_tiles(probe_members, "height"))
    probes = probe_members.join(grid_heights, "group").withColumn(
        "across", _explode_range(F.col("parts"))
    )
    targets = members.join(grid_heights, "group").withColumn(
        "down", _explode_range(F.col("height"))
    )
    return probes.withColumns(
        {"down": _hash_bucket("height"), "probe": F.lit(True)}
    ).unionByName(
        targets.withColumns({"across": _hash_bucket("parts"), "probe": F.lit(False)})
    )


def _count_tiles(members: DataFrame, name: str) -> DataFrame:
    """Count the tiles needed to hold each group's members."""
    return members.groupBy("group").agg(
        F.ceil(F.sum("weight") / TILE_CHARACTERS).alias(name)
    )


def _hash_bucket(num_buckets_col: str, *seed: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", *seed), F.col(num_buckets_col))


def _explode_range(limit: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), limit - 1))


def _link_tile(tile: pa.Table, resemblance: SimilarityConfig) -> pa.Table:
    """Compare a tile's probes with its other rows and return edges between merged components."""
    hash_sets = shingle_sets(tile["text"].combine_chunks(), resemblance.shingle_words)
    sizes = np.array([len(shingles) for shingles in hash_sets])
    unique_hashes, ranks = np.unique(np.concatenate(hash_sets), return_inverse=True)
    rank_sets = np.split(ranks, lengths_to_offsets(sizes)[1:-1])
    sketches = np.full((len(rank_sets), resemblance.sketch_size), len(unique_hashes))
    for sketch, shingles in zip(sketches, rank_sets):
        sketch[: len(shingles)] = shingles[: len(sketch)]
    numerator, denominator = resemblance.ratio.as_integer_ratio()
    min_shared = (-(-sizes * numerator // denominator)).clip(
        1, resemblance.least_shared
    )

    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    unvisited = np.ones(len(rank_sets), bool)
    in_probe = np.zeros(len(unique_hashes) + 1, bool)
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        unvisited[probe] = False
        in_probe[rank_sets[probe]] = True
        targets = np.flatnonzero(unvisited & (labels != labels[probe]))
        for target in targets[
            in_probe[sketches[targets]].sum(axis=1) >= min_shared[targets]
        ]:
            if labels[target] != labels[probe]:
                num_shared = np.count_nonzero(in_probe[rank_sets[target]])
                if num_shared * denominator >= numerator * (
                    sizes[probe] + sizes[target] - num_shared
                ):
                    min_label, max_label = sorted((labels[probe], labels[target]))
                    labels[labels == max_label] = min_label
        in_probe[rank_sets[probe]] = False
    is_merged = labels != initial_labels
    return pa.table({"a": initial_labels[is_merged], "b": labels[is_merged]})
