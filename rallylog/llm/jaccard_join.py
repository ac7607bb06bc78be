"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and scalable distributed set similarity joins for big data analytics".

1. Order shingles by document frequency, rarest first. Singleton shingles (found in one document)
   cannot add to an overlap, so only their count is kept. Identical sets are deduplicated.
2. Generate candidate pairs by *prefix filtering*: two similar sets must share a shingle within a
   short prefix of that order.
3. Range-partition the order into *fragments*. A separate task counts a pair's overlap in each
   fragment, reading only that segment of the two sets, and the partial counts are summed per pair.

Connected components are computed in two passes. The first compares each set only with the hub (the
most central set) of each of its prefix shingles. The second compares all candidates that are still
in different components. This preserves connectivity, and a large cluster of near-duplicates costs
only one pair per member.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylog.llm.arrays import (
    Ragged,
    distinct,
    lengths_to_offsets,
    run_offsets,
    window_hashes,
    word_hashes,
)
from rallylog.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from rallylog.llm.census import DistributedCounter, Occurrences
from rallylog.llm.components import connected_components
from rallylog.llm.tasks import (
    Columns,
    group_count,
    group_of,
    map_groups,
    shuffle_partitions,
    stage_and_clean_shuffles,
    stage_aggregates,
)

_SETS_SCHEMA = "node long, doc_id long, size long, digest binary, ranks array<long>, parity array<long>"
_OVERLAPS_SCHEMA = "left long, right long, sizes long, overlap long"
_HASH_BITS = 58
_MAX_RANK = np.iinfo(np.int64).max
_PARITY_WORDS = 16
_SHINGLES_PER_GROUP = 1 << 20


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    A shorter text is a single shingle. A null or blank text has an empty set and matches nothing.
    Rows are identified by position, so rows with null or duplicate ids are matched on their text
    as usual. The threshold is inclusive. Texts are never truncated, other columns are ignored, and
    empty input produces empty output. Shingles are compared by 58-bit hash.

    ``fragments``, ``tile_sets`` (the maximum sets per side of a tile when pairing the sets that
    share a shingle) and ``block_bytes`` control parallelism and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        fragments: int = 4,
        tile_sets: int = 1024,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1 or fragments < 2:
            raise ValueError(
                "need 0 < threshold <= 1, shingle_words >= 1 and fragments >= 2"
            )
        self._threshold = Fraction(str(threshold)).limit_denominator(1_000_000)
        self._fragments = fragments
        self._tile_sets = tile_sets
        self._blocks = BlockedCorpus(docs, block_bytes)
        counter = DistributedCounter(self._blocks.count)
        shingle_counts = counter.take(
            self._blocks, partial(_shingle_occurrences, shingle_words)
        )
        rank_sets = partial(_ranked_sets, shingle_words, self._threshold, counter)
        ranked_sets = stage_and_clean_shuffles(
            self._blocks.map(rank_sets, _SETS_SCHEMA, shingle_counts)
        )
        eligible = ranked_sets.where(F.col("digest").isNotNull())
        set_ids = stage_aggregates(eligible, "digest", set=F.min("node"))
        isolated = ranked_sets.where(F.col("digest").isNull()).withColumn(
            "set", F.col("node")
        )
        members = eligible.join(set_ids, "digest").unionByName(isolated)
        self._members = stage_and_clean_shuffles(
            members.select("node", "doc_id", "size", "set")
        )
        canonical_nodes = set_ids.select(F.col("set").alias("node"))
        self._sets = stage_and_clean_shuffles(
            eligible.join(canonical_nodes, "node").drop("doc_id", "digest")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each document.

        ``component_id`` is the smallest id in the document's connected component, and is null only
        if every id in it is null. Matched documents with identical sets share a ``set_id``.
        """
        n_shingles = F.col("size").alias("n_shingles")
        set_id = F.col("set").alias("set_id")
        component_ids = stage_aggregates(
            self._rooted, "root", component_id=F.min("doc_id")
        )
        return self._rooted.join(component_ids, "root").select(
            "doc_id", n_shingles, "component_id", set_id
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each component."""
        canonical_node = F.min_by(
            "node", F.struct(F.isnull("doc_id"), "doc_id", "node")
        )
        retained_nodes = self._rooted.groupBy("root").agg(canonical_node.alias("node"))
        return self._blocks.select(retained_nodes, "node")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets.

        The columns are ``left_set_id``, ``right_set_id`` and ``similarity``. The output is
        quadratic in the size of a near-duplicate cluster; :meth:`components` needs far fewer pairs.
        """
        unmerged_postings = self._postings.withColumn("root", F.col("node"))
        return self._verified(self._pairs_across_components(unmerged_postings)).select(
            F.least("left", "right").alias("left_set_id"),
            F.greatest("left", "right").alias("right_set_id"),
            (F.col("overlap") / (F.col("sizes") - F.col("overlap"))).alias(
                "similarity"
            ),
        )

    @cached_property
    def _rooted(self) -> DataFrame:
        """All rows, labelled with the ``root`` of their connected component."""
        hub_edges = self._verified(self._pairs_with_hubs())
        roots = connected_components(hub_edges.select("left", "right"))
        cross_pairs = self._pairs_across_components(
            _with_roots(self._postings, "node", roots)
        )
        roots = connected_components(
            self._verified(cross_pairs).select("left", "right").union(roots)
        )
        return _with_roots(self._members, "set", roots)

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index with one row per set and prefix shingle that could still yield a match.

        ``rest`` is an upper bound on the overlap of two sets if this is their first shared shingle.
        """
        slack = F.size("ranks") - _min_overlap(self._threshold, F.col("size"))
        prefix = F.slice("ranks", 1, slack + 1)
        entries = F.arrays_zip(
            prefix.alias("shingle"), F.array_prepend(prefix, None).alias("before")
        )
        exploded = self._sets.select(
            "node",
            "size",
            _singleton_shingle_count(),
            F.posexplode(entries).alias("place", "entry"),
        )
        max_overlap = (F.col("size") - F.col("peculiar") - F.col("place")).alias("rest")
        postings = exploded.select("node", "size", "peculiar", "entry.*", max_overlap)
        postings = postings.dropna(subset="shingle")
        hub = F.min(F.struct("peculiar", "node", "size", "rest"))
        shingle_stats = stage_aggregates(
            postings, "shingle", hub=hub, least_size=F.min("size"), holders=F.count("*")
        )
        return stage_and_clean_shuffles(
            postings.join(shingle_stats.where(F.col("holders") > 1), "shingle")
            .where(self._reaches(F.col("rest"), F.col("size") + F.col("least_size")))
            .select("shingle", "node", "size", "rest", "before", "hub", "holders")
        )

    def _pairs_with_hubs(self) -> DataFrame:
        non_hubs = self._postings.where(F.col("node") != F.col("hub.node"))
        salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("holders") / self._tile_sets))
        posting = F.struct("node", "size", "rest")
        tile = F.xxhash64("hub.node", salt)
        pairs = non_hubs.select("shingle", "hub", posting, tile).toDF(
            "shingle", "a", "b", "tile"
        )
        return self._candidates(pairs)

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """In each posting list, pair the sets outside the largest component with all other sets.

        Long posting lists are split into square tiles, one per task. Parity bitmaps prune nearly
        all pairs that are similar but below the threshold, such as pages from the same template,
        before the pairs are shuffled.
        """
        component_sizes = postings.groupBy("shingle", "root").agg(
            F.count("*").alias("sets")
        )
        shingle_stats = component_sizes.groupBy("shingle").agg(
            F.max(F.struct("sets", "root")).alias("main"), F.sum("sets").alias("sets")
        )
        n_outside_main = F.col("sets") - F.col("main.sets")
        tile_size = F.least(n_outside_main, F.lit(self._tile_sets))
        posting = F.struct(
            "node", "size", "rest", "before", "root", "parity", "peculiar"
        )
        unresolved = postings.join(
            stage_and_clean_shuffles(shingle_stats.where(n_outside_main > 0)), "shingle"
        )
        unresolved = unresolved.join(
            self._sets.select("node", "parity", _singleton_shingle_count()), "node"
        ).select(
            "shingle",
            posting.alias("holder"),
            (F.col("root") != F.col("main.root")).alias("stray"),
            F.ceil(n_outside_main / tile_size).alias("rows"),
            F.ceil(F.col("sets") / tile_size).alias("columns"),
        )

        def assign_tile(count_col: str) -> Column:
            return F.pmod(F.xxhash64("holder.node"), F.col(count_col))

        def explode_tiles(count_col: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

        left = unresolved.where("stray").select(
            "shingle", assign_tile("rows"), explode_tiles("columns"), "holder"
        )
        right = unresolved.select(
            "shingle", explode_tiles("rows"), assign_tile("columns"), "holder", "stray"
        )
        tile_keys = ["shingle", "row", "column"]
        # Tiles are small but compute-intensive, so Spark must not coalesce their partitions.
        n_partitions = shuffle_partitions(postings.sparkSession)
        pairs = left.toDF(*tile_keys, "a").repartition(n_partitions, *tile_keys)
        pairs = pairs.join(
            right.toDF(*tile_keys, "b", "stray").repartition(n_partitions, *tile_keys),
            tile_keys,
        )
        a, b = F.col("a"), F.col("b")
        parity_diffs = (
            a["parity"][word].bitwiseXOR(b["parity"][word])
            for word in range(_PARITY_WORDS)
        )
        total_size = a["size"] + b["size"]
        n_singletons = a["peculiar"] + b["peculiar"]
        max_overlap = (
            total_size - n_singletons - sum(map(F.bit_count, parity_diffs))
        ) / 2
        already_paired = (a["before"] == b["before"]).eqNullSafe(True)
        new_pairs = pairs.where(~already_paired).where("a.root < b.root OR NOT stray")
        candidates = new_pairs.where(self._reaches(max_overlap, total_size))
        return self._candidates(candidates.withColumn("tile", F.xxhash64(*tile_keys)))

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        total_size = F.col("a.size") + F.col("b.size")
        return (
            pairs.where(self._reaches(F.least("a.rest", "b.rest"), total_size))
            .groupBy(F.col("a.node").alias("left"), F.col("b.node").alias("right"))
            .agg(
                F.min(total_size).alias("sizes"),
                F.min_by("tile", "shingle").alias("tile"),
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the threshold, with their exact overlap.

        Pairs are hash-partitioned into cells by tile. Each task counts one fragment for one cell
        and receives that fragment of each set once, regardless of how many pairs include the set.
        """
        pairs = stage_and_clean_shuffles(pairs)
        endpoints = pairs.select(
            "tile", "sizes", F.explode(F.array("left", "right")).alias("node")
        )
        size_estimates = endpoints.groupBy("tile", "node").agg(
            (F.max("sizes") / 2).alias("size")
        )
        (total_shingles,) = size_estimates.select(F.sum("size")).first()
        if not total_shingles:
            return pairs.select(
                "left", "right", "sizes", F.col("sizes").alias("overlap")
            )
        n_fragments = self._fragments
        n_cells = group_count(
            pairs.sparkSession, total_shingles, n_fragments * _SHINGLES_PER_GROUP
        )
        pairs, endpoints = (
            df.withColumn("cell", group_of(n_cells, "tile"))
            for df in (pairs, endpoints)
        )
        group = (F.col("cell") * n_fragments + F.col("fragment")).alias("group")
        pair_fragments = pairs.withColumn(
            "fragment", F.explode(F.lit(list(range(n_fragments))))
        )
        segments = (
            endpoints.select("cell", "node")
            .distinct()
            .join(self._sets, "node")
            .select(
                "cell",
                "node",
                F.posexplode(self._segments).alias("fragment", "segment"),
            )
        )
        partial_overlaps = map_groups(
            _partial_overlaps,
            _OVERLAPS_SCHEMA,
            pair_fragments.select(group, "left", "right", "sizes"),
            segments.select(group, "node", "segment"),
            key="group",
            groups=n_cells * n_fragments,
        )
        totals = partial_overlaps.groupBy("left", "right", "sizes").agg(
            F.sum("overlap").alias("overlap")
        )
        return stage_and_clean_shuffles(
            totals.where(self._reaches(F.col("overlap"), F.col("sizes")))
        )

    @cached_property
    def _segments(self) -> Column:
        """A set's ranks as one segment per fragment, split at quantiles to balance their sizes."""
        sampled_rank = F.get("ranks", F.pmod(F.hash("node"), F.size("ranks")))
        quantiles = [i / self._fragments for i in range(1, self._fragments)]
        (split_points,) = self._sets.select(
            F.percentile_approx(sampled_rank, quantiles)
        ).first()

        def filter_ranks(low: int, high: int) -> Column:
            return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

        return F.array(
            *(
                filter_ranks(*bounds)
                for bounds in pairwise([-1, *split_points, _MAX_RANK])
            )
        )

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and combined size meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )


def _singleton_shingle_count() -> Column:
    """Count the shingles in a set that occur in no other document."""
    return (F.col("size") - F.size("ranks")).alias("peculiar")


def _min_overlap(threshold: Fraction, size: Column) -> Column:
    return F.ceil(size * threshold.numerator / threshold.denominator).cast("int")


def _shingle_sets(texts: pa.Array, words: int) -> Ragged:
    """Return the distinct shingle hashes of each text in ascending order."""
    shingles = window_hashes(word_hashes(pc.ascii_lower(texts)), words).sort_rows()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[run_offsets(shingles.values)] = is_first[shingles.starts] = True
    return shingles.keep(is_first[:-1])


def _shingle_occurrences(words: int, block: Block) -> Occurrences:
    sets = _shingle_sets(block.texts, words)
    return Occurrences(sets.values, sets.owners(), np.zeros(len(sets.values), np.int32))


def _ranked_sets(
    words: int,
    threshold: Fraction,
    census: DistributedCounter,
    block: Block,
    answers: pa.Table,
) -> Columns:
    """Map each row's shared shingles to global ranks, if it has enough to meet the threshold."""
    sets = _shingle_sets(block.texts, words)
    is_shared, counts, _ = census.look_up(sets.values, answers)
    shared = sets.keep(is_shared)
    log_counts = np.log2(counts).astype(np.int64)
    ranks = log_counts << _HASH_BITS | (shared.values >> 64 - _HASH_BITS).astype(
        np.int64
    )
    has_min_shared = (
        shared.lengths * threshold.denominator >= sets.lengths * threshold.numerator
    )
    is_eligible = has_min_shared & (sets.lengths > 0)
    ranked = Ragged(ranks, shared.offsets).keep(is_eligible[shared.owners()])
    digests = [xxhash.xxh3_128_digest(row) for row in sets]
    return {
        "node": block.addresses,
        "doc_id": block.rows["doc_id"],
        "size": sets.lengths,
        "digest": pa.array(digests, mask=~is_eligible),
        "ranks": ranked.sort_rows().to_lists(),
        "parity": _parity_bits(ranked).to_lists(),
    }


def _parity_bits(sets: Ragged) -> Ragged:
    """Build a parity bitmap for each set by flipping one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    n_bits = 64 * _PARITY_WORDS
    is_nonempty = sets.lengths > 0
    bit_positions = (np.cumsum(is_nonempty) - 1)[
        sets.owners()
    ] * n_bits + sets.values % n_bits
    words = np.zeros(is_nonempty.sum() * _PARITY_WORDS, np.int64)
    np.bitwise_xor.at(words, bit_positions // 64, 1 << bit_positions % 64)
    return Ragged(words, lengths_to_offsets(is_nonempty * _PARITY_WORDS))


def _partial_overlaps(_: int, pairs: pa.Table, sets: pa.Table) -> Columns:
    """Count the shingles that each pair shares within one fragment."""
    vocabulary, codes = distinct(pc.list_flatten(sets["segment"]))
    segments = Ragged(codes, Ragged.of_lists(sets["segment"]).offsets)
    pairs = pairs.sort_by("left")
    left, right = (
        pc.index_in(pairs[side], sets["node"]).to_numpy() for side in ("left", "right")
    )
    overlaps = np.zeros(len(left), np.int64)
    in_left = np.zeros(len(vocabulary), bool)
    for start, end in pairwise(run_offsets(left)):
        left_segment = segments.take(left[start : start + 1])
        right_segments = segments.take(right[start:end])
        in_left[left_segment.values] = True
        overlaps[start:end] = right_segments.sums(in_left[right_segments.values])
        in_left[left_segment.values] = False
    return {name: pairs[name] for name in ("left", "right", "sizes")} | {
        "overlap": overlaps
    }


def _with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    labelled = df.join(roots.toDF(node_col, "root"), node_col, "left")
    return labelled.withColumn("root", F.coalesce("root", node_col))
