"""Group near-duplicate documents into classes by the weighted Jaccard similarity of their word shingles.

1. Compute a BagMinHash signature for each text in one pass and split it into LSH bands. Documents with
   identical shingle bags are linked immediately, and only the one with the lowest id is processed further.
2. Treat documents that share a band as candidates. Buckets with the same minimum id are merged into a cluster,
   so each text is shuffled to a few clusters rather than once per band.
3. Count shingles in clusters that are too large for one task. Prune texts with too many unique shingles to
   match any other, which eliminates the clusters caused by shared boilerplate.
4. Split each cluster into slightly overlapping blocks of bounded size. A task computes the exact multiset
   overlaps within a block and returns only a spanning forest of the matches.
5. In multi-block clusters, compare the documents outside the largest class with all others, block by block.
   No candidate pair is missed, and the cost of a group of duplicates stays linear in its size.

The duplicate classes are the connected components of the resulting graph.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, min_by, struct, xxhash64

from treelens.functions.draws import uniform
from treelens.functions.sql import quoted
from treelens.llm.arrays import matrix_to_list_array
from treelens.llm.bag_minhash import (
    compute_band_hashes,
    build_shingle_bags,
    compute_signatures,
    pairwise_weighted_jaccard,
)
from treelens.llm.components import connected_components
from treelens.llm.tasks import map_arrow_batches, chunk_by_size
from treelens.llm.words import sanitize_text
from treelens.operators.frames import aggregate, get_shuffle_partitions
from treelens.operators.joins import lookup_join, salted_join
from treelens.workspace import Measured, ScratchScope, measure, store

BRIDGES_PER_BLOCK = 16
# Compute signatures in chunks of about this many points so that the arrays fit in the CPU cache.
_POINTS_AT_ONCE = 60_000


@dataclass(frozen=True)
class MatchConfig:
    """Similarity threshold, LSH parameters and block size limits for near-duplicate detection.

    With the default bands, the false negative rate is 6 in 100,000 for pairs at the threshold and 3 in 10 million
    at a similarity of 0.85. Blocks hold about `block_documents` texts, or fewer if they reach `block_shingles`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    slots_per_band: int = 6
    block_documents: int = 500
    block_shingles: int = 400_000


def assign_duplicate_classes(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add or replace `class_id`, the minimum `doc_id` in each document's duplicate class.

    Matching ignores case and whitespace. Null and empty texts are duplicates of each other. Rows with the same
    id are treated as one document and share a class; rows with a null id are not compared and get a null class.
    """
    base_docs = docs.drop("class_id")
    labeled = lookup_join(
        base_docs,
        _find_duplicate_members(docs, _find_duplicate_ids(docs), matching),
        ["doc_id"],
    )
    return labeled.select(
        *map(quoted, base_docs.columns),
        coalesce("class_id", "doc_id").alias("class_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each class from `assign_duplicate_classes`, with its columns unchanged.

    Ties on id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    duplicate_ids = _find_duplicate_ids(docs)
    deduplicated = lookup_join(
        docs,
        _find_duplicate_members(docs, duplicate_ids, matching),
        ["doc_id"],
        "left_anti",
    )
    if duplicate_ids.n_rows:
        tied_rows = lookup_join(deduplicated, duplicate_ids, ["doc_id"], "left_semi")
        canonical_rows = (
            tied_rows.groupBy("doc_id")
            .agg(min_by(struct("*"), sanitize_text()).alias("row"))
            .select("row.*")
        )
        deduplicated = lookup_join(
            deduplicated, duplicate_ids, ["doc_id"], "left_anti"
        ).union(canonical_rows)
    return deduplicated.select(*map(quoted, docs.columns))


def _find_duplicate_ids(docs: DataFrame) -> Measured:
    return measure(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )


def _find_duplicate_members(
    docs: DataFrame, duplicate_ids: Measured, matching: MatchConfig
) -> Measured:
    """Return (doc_id, class_id) for every document except the one with the lowest id in each class."""
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    with ScratchScope() as scratch:
        sketches = store(_compute_sketches(texts, matching))
        bags = store(
            aggregate(
                sketches,
                ["digest", "n_shingles", "buckets"],
                "min(doc_id) AS doc_id",
                "count(*) AS n",
            )
        )
        canonical_ids = measure(
            bags.filter("n > 1").selectExpr("digest", "doc_id AS original")
        )
        exact_matches = lookup_join(
            sketches.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
        ).drop("digest")

        members = store(_find_candidate_clusters(bags))
        texts = _get_member_texts(members, texts)
        texts = store(texts.distinct() if duplicate_ids.n_rows else texts)
        large_clusters = _find_large_clusters(members, matching)
        if large_clusters.n_rows:
            members = store(
                _prune_unmatchable_members(members, large_clusters, texts, matching)
            )
            large_clusters = _find_large_clusters(members, matching)
        blocks = _assign_blocks(members, large_clusters, matching)
        classes = connected_components(
            exact_matches.union(_verified_links(blocks, texts, matching))
        )
        if large_clusters.n_rows:
            tiles = _build_candidate_block_pairs(
                lookup_join(members, large_clusters, ["cluster"], "left_semi"),
                classes,
                matching,
            )
            classes = connected_components(
                classes.rows.union(_verified_links(tiles, texts, matching))
            )
        return scratch.keep_measured(classes.rows.toDF("doc_id", "class_id"))


def _compute_sketches(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    n_slots = matching.n_bands * matching.slots_per_band

    def sketch_batch(doc_ids: pa.Array, batch_texts: pa.Array) -> pa.RecordBatch:
        bags = build_shingle_bags(batch_texts, matching.shingle_words)
        chunks = chunk_by_size(bags.sizes + 4 * n_slots, _POINTS_AT_ONCE)
        signatures = np.concatenate(
            [compute_signatures(bags.part(*chunk), n_slots) for chunk in chunks]
        )
        columns = [
            doc_ids,
            bags.digests(),
            bags.sizes,
            matrix_to_list_array(compute_band_hashes(signatures, matching.n_bands)),
        ]
        return pa.record_batch(columns, ["doc_id", "digest", "n_shingles", "buckets"])

    return map_arrow_batches(
        texts,
        sketch_batch,
        "doc_id BIGINT, digest BINARY, n_shingles BIGINT, buckets ARRAY<BIGINT>",
    )


def _find_candidate_clusters(bags: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, cluster) for documents that share an LSH bucket."""
    bucket_entries = bags.selectExpr(
        "explode(buckets) AS bucket", "doc_id", "n_shingles"
    )
    shared_buckets = store(
        aggregate(
            bucket_entries, ["bucket"], "min(doc_id) AS cluster", "count(*) AS n"
        ).filter("n > 1")
    )
    return (
        salted_join(
            bucket_entries, shared_buckets.drop("n"), ["bucket"], load=shared_buckets
        )
        .drop("bucket")
        .distinct()
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return lookup_join(
        texts, measure(members.select("doc_id").distinct()), ["doc_id"], "left_semi"
    )


def _block_fraction_expr(matching: MatchConfig) -> str:
    """Return a SQL expression for the fraction of a block's capacity that a member uses."""
    min_shingles = matching.block_shingles // matching.block_documents
    max_shingles = matching.block_shingles
    return (
        f"least(greatest(n_shingles, {min_shingles}), {max_shingles}) / {max_shingles}"
    )


def _find_large_clusters(members: DataFrame, matching: MatchConfig) -> Measured:
    sizes = aggregate(
        members,
        ["cluster"],
        f"ceil(sum({_block_fraction_expr(matching)})) AS n_blocks",
        "min(n_shingles) AS shortest",
    )
    return measure(sizes.filter("n_blocks > 1"))


def _prune_unmatchable_members(
    members: DataFrame,
    large_clusters: Measured,
    texts: DataFrame,
    matching: MatchConfig,
) -> DataFrame:
    """Drop members of large clusters whose similarity upper bound is below the threshold.

    The bound assumes a match that contains all of the text's shared shingles and is as short as the cluster allows.
    """

    def extract_shingles(
        text_hashes: pa.Array, batch_texts: pa.Array
    ) -> pa.RecordBatch:
        bags = build_shingle_bags(batch_texts, matching.shingle_words)
        starts, weights = bags.runs()
        columns = [
            text_hashes.take(bags.owners[starts]),
            bags.elements[starts].view(np.int64),
            weights,
        ]
        return pa.record_batch(columns, ["holder", "shingle", "weight"])

    member_texts = _get_member_texts(
        lookup_join(members, large_clusters, ["cluster"], "left_semi"), texts
    )
    member_texts = member_texts.withColumn("holder", xxhash64("text"))
    postings = map_arrow_batches(
        member_texts.select("holder", "text"),
        extract_shingles,
        "holder BIGINT, shingle BIGINT, weight BIGINT",
    )
    shingle_stats = aggregate(
        postings,
        ["shingle"],
        "count(*) AS n_holders",
        "min(holder) AS holder",
        "sum(weight) AS weight",
    )
    unique_per_text = measure(
        aggregate(
            shingle_stats.filter("n_holders = 1"), ["holder"], "sum(weight) AS n_own"
        )
    )
    # The same doc_id can appear with multiple texts.
    unique_counts = lookup_join(member_texts.drop("text"), unique_per_text, ["holder"])
    unique_per_id = aggregate(
        unique_counts, ["doc_id"], "min(coalesce(n_own, 0)) AS n_own"
    )

    member_stats = lookup_join(
        lookup_join(members, large_clusters, ["cluster"]),
        measure(unique_per_id),
        ["doc_id"],
    )
    max_similarity = expr(
        "(n_shingles - n_own) / greatest(n_shingles, shortest + n_own)"
    )
    return member_stats.filter(
        isnull("shortest") | (max_similarity >= matching.threshold)
    ).select(*members.columns)


def _assign_blocks(
    members: DataFrame, large_clusters: Measured, matching: MatchConfig
) -> DataFrame:
    """Hash-partition each cluster into blocks. A few members go into two to link similar texts across blocks."""
    primary, secondary = (
        f"pmod(xxhash64({salt}, cluster, doc_id), coalesce(n_blocks, 1))"
        for salt in (1, 2)
    )
    is_bridge = f"{uniform('cluster', 'doc_id')} < {BRIDGES_PER_BLOCK} * {_block_fraction_expr(matching)}"
    tile_expr = f"explode(array_distinct(array({primary}, IF({is_bridge}, {secondary}, {primary})))) AS tile"
    return lookup_join(members, large_clusters, ["cluster"]).selectExpr(
        "doc_id", "cluster", tile_expr
    )


def _build_candidate_block_pairs(
    members: DataFrame, classes: Measured, matching: MatchConfig
) -> DataFrame:
    """Build block pairs (tiles) covering every pair of cluster members, except pairs within its largest class.

    Blocks outside the largest class are numbered first, followed by the blocks of the largest class.
    """
    labeled = lookup_join(members, classes.renamed("doc_id", "class_id"), ["doc_id"])
    labeled = store(labeled.withColumn("class_id", coalesce("class_id", "doc_id")))
    layouts = aggregate(
        aggregate(
            labeled,
            ["cluster", "class_id"],
            f"sum({_block_fraction_expr(matching)}) AS room",
        ),
        ["cluster"],
        "max_by(class_id, (room, class_id)) AS largest",
        "ceil(max(room)) AS n_largest",
        "ceil(sum(room) - max(room)) AS n_rest",
    )
    block_expr = "IF(class_id = largest, n_rest + pmod(xxhash64(doc_id), n_largest), pmod(xxhash64(doc_id), n_rest))"
    return (
        lookup_join(
            labeled, measure(layouts.filter("n_rest > 0")), ["cluster"], "inner"
        )
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner",
            expr(
                "explode(sequence(0L, n_rest + IF(class_id = largest, 0, n_largest) - 1))"
            ),
        )
        .selectExpr(
            "doc_id",
            "cluster",
            "greatest(block, partner) * n_rest + least(block, partner) AS tile",
        )
    )


def _verified_links(
    tiles: DataFrame, texts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the edges of a spanning forest that connects the near duplicates within each (cluster, tile)."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        bags = build_shingle_bags(tile["text"].combine_chunks(), matching.shingle_words)
        doc_ids = tile["doc_id"].to_numpy()
        root_ids = doc_ids[
            _label_components(pairwise_weighted_jaccard(bags) >= matching.threshold)
        ]
        return pa.table(
            {
                "doc_id": doc_ids[doc_ids != root_ids],
                "other": root_ids[doc_ids != root_ids],
            }
        )

    tile_texts = lookup_join(texts, measure(tiles), ["doc_id"], "inner")
    partitioned = tile_texts.repartition(
        get_shuffle_partitions(tiles.sparkSession), "cluster", "tile"
    )
    return partitioned.groupBy("cluster", "tile").applyInArrow(
        find_tile_links, "doc_id BIGINT, other BIGINT"
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > 1
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
