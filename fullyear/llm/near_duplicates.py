"""Cluster exact and near-duplicate documents.

1. Exact duplicates are collapsed to one `original`, so they add no work and do not skew weights.
2. Each original becomes a TF-IDF vector of shingles. Documents whose private (unshared) shingles
   alone keep them below the threshold are pruned. The rest are bucketed with MinHash LSH.
3. Each document is compared with its *anchor* (column `home`), the most typical document in any of
   its buckets. This connects most of a large near-duplicate group with one comparison per document.
4. Pairs that share a bucket and are not yet connected through an anchor are compared in tiles of
   bounded size. Buckets are never capped, and tasks emit only edges that join separate components.

A group of near duplicates raises the document frequency of its shared text, so under TF-IDF alone
its members become less similar as the group and the corpus grow. If the group counted as one
document, its shared text would be as rare as its edits. Shingles are therefore also sampled and
compared with binary *presence* weights, where each shingle counts as 1.

A document's *private weight ratio* (column `oddness`) is the fraction of its weight that comes from
private shingles, taking the smaller of the two weightings. The ratios of two documents bound their
similarity under both weightings, so large groups are stratified by ratio before tiling, and tile
pairs that cannot contain an edge are skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fullyear.functions.arithmetic import sum_or_zero
from fullyear.llm.shingles import WEIGHTINGS, tf_idf_vectors
from fullyear.llm.tables import (
    ColumnStream,
    deduplicate_by_key,
    map_arrow_column,
    text_or_empty,
    row_struct,
)
from fullyear.llm.weighted_minhash import TOLERANCE, band_keys, find_spanning_edges
from fullyear.operators.components import connected_components
from fullyear.operators.joins import join_lookup
from fullyear.workspace import materialize, store

# Target number of shingles per tile, and the minimum counted for each document when sizing tiles.
_TILE_SHINGLES, _LEAST_SHINGLES = 1 << 18, 1 << 8
# Number of private weight ratio strata (column `grade`) for groups larger than one tile.
_N_STRATA = 8
_SIDES = ("left", "right")


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 24,
    band_width: int = 5,
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the cluster) and `keep` for each document.

    Two documents share an edge if the weighted Jaccard similarity of their shingles is at least
    `threshold` under TF-IDF or presence weights. Clusters are the connected components. Near
    duplicates stay connected regardless of how many there are. Document frequencies count each
    distinct text once. With the default bands, LSH misses 1 in 13,000 pairs at a similarity of
    exactly 0.8, and 1 in two billion at 0.9.

    Matching ignores case and whitespace type. A text with fewer than `shingle_words` words is a
    single shingle, so null, empty and blank texts form one cluster. Rows are deduplicated by id,
    keeping the text that sorts first, and rows with a null id are excluded. Texts are never
    truncated. Other columns are ignored, and an empty input gives an empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    documents = documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    documents = deduplicate_by_key(documents, "doc_id", col("text"))
    members = _map_exact_duplicates(documents)
    is_duplicate = col("doc_id") != col("original")
    n_texts, n_bytes = (
        members.where(~is_duplicate).agg(count("*"), sum_or_zero("n_bytes")).first()
    )
    originals = join_lookup(
        documents, members.where(is_duplicate).select("doc_id"), ["doc_id"], "anti"
    )

    vectors = tf_idf_vectors(originals, n_texts, n_bytes, shingle_words)
    vectors = store(vectors.where(_private_weight_ratio() <= 1 - threshold + TOLERANCE))
    edges = _build_similarity_edges(
        vectors, _compute_signatures(vectors, n_bands, band_width), threshold
    )
    roots = connected_components(edges).withColumnRenamed("node", "original")
    class_id = coalesce("root", "original")
    return join_lookup(members, roots, ["original"], "left").select(
        "doc_id", class_id.alias("class_id"), (class_id == col("doc_id")).alias("keep")
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row per cluster and every row with a null id, preserving all columns."""
    duplicate_ids = (
        cluster_near_duplicates(documents, threshold)
        .where(~col("keep"))
        .select("doc_id")
    )
    unique_docs = deduplicate_by_key(documents, "doc_id", text_or_empty())
    keyed_rows = unique_docs.select("doc_id", row_struct(unique_docs).alias("row"))
    representatives = join_lookup(keyed_rows, duplicate_ids, ["doc_id"], "anti").select(
        "row.*"
    )
    return representatives.union(documents.where(isnull("doc_id")))


def _map_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `original` (the smallest id with the same text)."""
    digest = unhex(sha2("text", 256))
    n_bytes = octet_length("text")
    digests = store(
        documents.select("doc_id", digest.alias("digest"), n_bytes.alias("n_bytes"))
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    members = join_lookup(digests, duplicate_digests, ["digest"], "left")
    original = coalesce("original", "doc_id").alias("original")
    return store(members.select("doc_id", "n_bytes", original))


def _private_weight_ratio() -> Column:
    return least(*(col(private) / col(total) for _, private, total in WEIGHTINGS))


def _compute_signatures(vectors: DataFrame, n_bands: int, band_width: int) -> DataFrame:
    """Return `doc_id`, LSH `bands`, `n_shingles`, `oddness`, and the private and total weights."""

    def compute_band_keys(columns: ColumnStream) -> ColumnStream:
        batches = map(pa.RecordBatch.from_struct_array, columns)
        return (band_keys(batch, n_bands, band_width) for batch in batches)

    bands = map_arrow_column(compute_band_keys, row_struct(vectors), "array<bigint>")
    return store(
        vectors.select(
            "doc_id",
            bands.alias("bands"),
            size("shingles").alias("n_shingles"),
            _private_weight_ratio().alias("oddness"),
            *(
                name
                for weighting in WEIGHTINGS
                for name in (weighting.private, weighting.total)
            ),
        )
    )


def _build_similarity_edges(
    vectors: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return (`node`, `root`) edges that connect all similar documents sharing a bucket.

    Documents are compared in *groups* (column `circle`). In the first pass, each anchor is one
    group and the documents assigned to it are another. In the second, each anchor's documents are
    split into those connected to it (`is_settled`) and the rest.
    """
    anchored = materialize(signatures.join(_assign_anchors(signatures), "doc_id"))
    anchor_group, candidate_group = (
        xxhash64("home", lit(role)) for role in ("host", "guest")
    )
    anchors = anchored.withColumn("home", col("doc_id")).withColumn(
        "circle", anchor_group
    )
    candidates = anchored.where(col("doc_id") != col("home")).withColumn(
        "circle", candidate_group
    )
    anchor_pairs = candidates.groupBy(
        anchor_group.alias("left"), candidate_group.alias("right")
    ).agg(lit(0.0).alias("left_least"), F.min("oddness").alias("right_least"))
    unconnected = anchors.union(candidates).withColumn("component", col("doc_id"))
    anchor_edges = _verify_candidates(unconnected, anchor_pairs, vectors, threshold)

    anchor_matches = anchor_edges.select(
        col("node").alias("doc_id"), col("root").alias("home")
    )
    members = (
        anchored.join(
            anchor_matches.withColumn("component", col("home")),
            ["doc_id", "home"],
            "left",
        )
        .withColumn("component", coalesce("component", "doc_id"))
        .withColumn("is_settled", col("component") == col("home"))
    )
    members = materialize(members.withColumn("circle", xxhash64("home", "is_settled")))
    group_pairs = _find_candidate_group_pairs(members, threshold)
    return anchor_edges.union(
        _verify_candidates(members, group_pairs, vectors, threshold)
    )


def _assign_anchors(signatures: DataFrame) -> DataFrame:
    """Assign an anchor (`home`) to each document that shares a bucket.

    The anchor is the document with the lowest private weight ratio in any of its buckets.
    """
    bucket_entries = signatures.select(
        "doc_id", "oddness", explode("bands").alias("bucket")
    )
    bucket_anchors = (
        bucket_entries.groupBy("bucket")
        .agg(F.min(struct("oddness", "doc_id")).alias("head"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    candidate_anchors = join_lookup(
        bucket_entries.drop("oddness"), bucket_anchors.drop("size"), ["bucket"]
    )
    return candidate_anchors.groupBy("doc_id").agg(
        F.min("head")["doc_id"].alias("home")
    )


def _may_match(threshold: float) -> Column:
    """Check whether the minimum private weight ratios `left_least` and `right_least` allow a match.

    Private weight adds only to the union, so for ratios a and b the similarity is at most
    1 / (1 + a / (1 - a) + b / (1 - b)).
    """
    a, b = col("left_least"), col("right_least")
    return (1 - a) * (1 - b) + 2 * TOLERANCE >= threshold * (1 - a * b)


def _sizes_may_match(threshold: float) -> Column:
    """Check whether `left` and `right` strata can share enough weight; true if `sizes` is null."""

    def can_reach_threshold(left: Column, right: Column) -> Column:
        max_intersection = least(left["most_shared"], right["most_shared"])
        min_union = left["least_total"] + right["least_total"] - max_intersection
        return max_intersection * (1 + 2 * TOLERANCE) >= threshold * min_union

    by_weighting = zip_with("left.sizes", "right.sizes", can_reach_threshold)
    return coalesce(array_contains(by_weighting, True), lit(True))


def _find_candidate_group_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return the `left` and `right` groups that may match within a shared bucket.

    Each side includes its minimum private weight ratio in those buckets. A group is also paired
    with itself unless it is already connected to its anchor.
    """
    bucket_groups = (
        members.withColumn("bucket", explode("bands"))
        .groupBy("bucket", "circle", "is_settled")
        .agg(count("*").alias("size"), F.min("oddness").alias("least"))
    )
    needs_self_pair = (~col("is_settled") & (col("size") > 1)).alias("meets_itself")

    def select_side(side: str, *extra_columns: Column) -> DataFrame:
        group = col("circle").alias(side)
        min_ratio = col("least").alias(f"{side}_least")
        return bucket_groups.select("bucket", group, min_ratio, *extra_columns)

    needs_comparison = when(col("left") == col("right"), col("meets_itself"))
    return (
        select_side("left", needs_self_pair)
        .join(select_side("right"), "bucket")
        .where(
            needs_comparison.otherwise(col("left") < col("right"))
            & _may_match(threshold)
        )
        .groupBy(*_SIDES)
        .agg(*(F.min(f"{side}_least").alias(f"{side}_least") for side in _SIDES))
    )


def _verify_candidates(
    members: DataFrame, meetings: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between the `members` of each group pair in `meetings`, one call per tile pair.

    An edge's `root` comes from the smaller tile, or from the left tile if their sizes are equal.
    """

    def find_edges(table: pa.Table) -> pa.Table:
        roots, nodes = (
            np.array(list(find_spanning_edges(table, threshold)), np.int64)
            .reshape(-1, 2)
            .T
        )
        return pa.table({"node": nodes, "root": roots})

    tile_members = _seats(members, meetings, threshold).join(vectors, "doc_id")
    return store(
        tile_members.groupBy(*_SIDES).applyInArrow(
            find_edges, "node bigint, root bigint"
        )
    )


def _seats(members: DataFrame, meetings: DataFrame, threshold: float) -> DataFrame:
    """Return one row per member of each (`left`, `right`) tile pair that may contain an edge."""
    stratum = floor(col("oddness") * _N_STRATA / (1 - threshold + TOLERANCE))
    members = members.withColumn("grade", stratum)
    strata = _stratify_large_groups(members)
    stratified = join_lookup(members, strata, ["circle", "grade"], "left")
    part = pmod(xxhash64("doc_id"), coalesce("n_tiles", lit(1)))
    tile = _tile_key(col("circle"), when(isnotnull("n_tiles"), col("grade")), part)
    return (
        _build_tile_pairs(meetings, strata, threshold)
        .withColumn("tile", explode(array_distinct(array(*_SIDES))))
        .join(
            stratified.select(tile.alias("tile"), "doc_id", "bands", "component"),
            "tile",
        )
        .withColumns({f"is_{side}": col("tile") == col(side) for side in _SIDES})
        .drop("tile")
    )


def _stratify_large_groups(members: DataFrame) -> DataFrame:
    """Return `n_tiles`, `least` (minimum ratio) and `sizes` per stratum of multi-tile groups."""
    weight_bounds = [
        struct(
            F.max(col(total) - col(private)).alias("most_shared"),
            F.min(total).alias("least_total"),
        )
        for _, private, total in WEIGHTINGS
    ]
    load = F.sum(greatest("n_shingles", lit(_LEAST_SHINGLES))) / _TILE_SHINGLES
    return materialize(
        members.groupBy("circle", "grade")
        .agg(
            load.alias("load"),
            F.min("oddness").alias("least"),
            array(*weight_bounds).alias("sizes"),
        )
        .withColumn("circle_load", F.sum("load").over(Window.partitionBy("circle")))
        .where(col("circle_load") > 1)
        .select("circle", "grade", "least", "sizes", ceil("load").alias("n_tiles"))
    )


def _build_tile_pairs(
    meetings: DataFrame, strata: DataFrame, threshold: float
) -> DataFrame:
    """Expand group pairs into tile pairs, first pruning pairs of strata that cannot match."""
    for side in _SIDES:
        meetings = (
            join_lookup(
                meetings.withColumn("circle", col(side)), strata, ["circle"], "left"
            )
            .withColumn(f"{side}_least", greatest(f"{side}_least", "least"))
            .withColumn(side, struct("circle", "grade", "n_tiles", "sizes"))
            .drop(*strata.columns)
        )
    pairs = meetings.where(_may_match(threshold) & _sizes_may_match(threshold))
    for side in _SIDES:
        parts = sequence(lit(0), coalesce(f"{side}.n_tiles", lit(1)) - 1)
        tile = _tile_key(col(f"{side}.circle"), col(f"{side}.grade"), col("part"))
        pairs = (
            pairs.withColumn("part", explode(parts))
            .withColumn(side, tile)
            .select(*_SIDES)
        )
    is_canonical_pair = (col("left.circle") != col("right.circle")) | (
        col("left") <= col("right")
    )
    return pairs.where(is_canonical_pair)


def _tile_key(group: Column, stratum: Column, part: Column) -> Column:
    """Build a tile key. A group that fits in one tile has no stratum, which is encoded as -1."""
    stratum = coalesce(stratum, lit(-1))
    return struct(group.alias("circle"), stratum.alias("grade"), part.alias("part"))
