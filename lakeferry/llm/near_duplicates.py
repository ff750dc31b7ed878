"""Join documents by the Jaccard similarity of their word shingles, and group them into similarity classes.

Identical texts are first deduplicated into one node. The LSH forest generates candidate buckets of nodes, but
candidate pairs are never enumerated. Instead, nodes that share buckets are packed into blocks of bounded size,
and each pair of blocks that shares a bucket forms a tile, which one task verifies exactly with a matrix product.
This spreads a large cluster of near duplicates over many tasks, and compares two nodes at most once, however
many buckets they share.

Words are split on whitespace and are not normalized. A text with fewer words than the shingle size is a single
shingle, so all texts without words, including null, match each other. Rows are identified by `doc_id` and text.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import quote_identifier, with_column_no_pushdown
from lakeferry.llm.arrays import (
    WHITESPACE_TOKENIZER,
    TextBuffer,
    distinct,
    offsets_to_run_ids,
    row_keys,
)
from lakeferry.llm.forest import Forest, candidate_buckets, build_shingles
from lakeferry.llm.frames import (
    unused_column_names,
    join_findings,
    broadcast_if_small,
    text_digest,
    text_or_empty,
)
from lakeferry.operators.graph import find_connected_components
from lakeferry.operators.joins import skew_join
from lakeferry.operators.lineage import materialize, materialize_and_measure
from lakeferry.session import apply_job_settings, get_shuffle_partitions

BLOCK_BYTES = 2**20

# Minimum size a text counts for in its block, which bounds the dimensions of a tile's matrix.
_MIN_TEXT_BYTES = 2**10
_SHINGLES_PER_PRODUCT = 2048
# Sentinel subgroup (`party`) for nodes that must be compared with all their candidates.
_NO_SUBGROUP = -1
_CANDIDATE_GROUP_KEY = ["anchor", "party"]


class _SimilarPairs(NamedTuple):
    """The similar pairs in a tile, as row indices with their Jaccard similarity."""

    first: np.ndarray
    second: np.ndarray
    jaccard: np.ndarray


def similar_pairs(
    docs: DataFrame, forest: Forest = Forest(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per similar pair of distinct texts: `doc_id`, `other_id` and their exact `jaccard` similarity.

    Each text is identified by the smallest id among its duplicates, and `doc_id` is the smaller id of the pair.
    Output can be quadratic in cluster size; `with_similarity_classes` counts the pairs without enumerating them.
    """
    candidates = _Candidates(docs, forest, block_bytes)
    return candidates.verify(
        candidates.nodes, _pairs_to_table, "doc_id long, other_id long, jaccard double"
    )


def with_similarity_classes(
    docs: DataFrame, forest: Forest = Forest(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `n_links`, the number of other rows similar to a row, and `class_id`, the smallest `doc_id` in its class.

    A class is a connected component of the similarity graph. Duplicate texts and repeated rows also count as links.
    Null ids are ignored, so `class_id` is null only if every id in the class is null. Texts are never truncated.
    Every row is returned, and empty input gives empty output. Existing columns with either name are replaced.
    """
    digest_col, class_id_col, n_links_col = unused_column_names(
        docs, "digest", "class_id", "n_links"
    )
    candidates = _Candidates(docs, forest, block_bytes)
    summaries = candidates.summarize(candidates.nodes)
    classes = (
        _assign_duplicate_classes(
            candidates.texts, find_connected_components(summaries, scope=())
        )
        .join(
            summaries.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr("digest", "class_id", "coalesce(links, 0) + copies - 1")
        .toDF(digest_col, class_id_col, n_links_col)
    )
    new_columns = {
        "class_id": F.coalesce(class_id_col, "doc_id"),
        "n_links": F.coalesce(n_links_col, F.lit(0)),
    }
    joined = docs.withColumn(digest_col, text_digest()).join(
        broadcast_if_small(classes, "80"), digest_col, "left"
    )
    return joined.withColumns(new_columns).drop(digest_col, class_id_col, n_links_col)


def drop_near_duplicates(
    docs: DataFrame, forest: Forest = Forest(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one unchanged row per class: the one with the smallest `doc_id`, breaking ties deterministically.

    Link counts are not needed here, so comparisons between already connected texts are skipped, and a large
    cluster of near duplicates takes linear time.
    """
    digest_col, leads_col = unused_column_names(docs, "digest", "leads")
    candidates = _Candidates(docs, forest, block_bytes)
    classes = (
        _assign_duplicate_classes(candidates.texts, candidates.connect())
        .select("digest", "leads")
        .toDF(digest_col, leads_col)
    )
    joined = join_findings(
        with_column_no_pushdown(docs, digest_col, text_digest()),
        classes,
        digest_col,
        "80",
    )
    row = F.struct(*map(quote_identifier, docs.columns))
    sort_key = F.struct(
        F.isnull("doc_id"), F.col("doc_id").cast("long"), F.xxhash64(row.cast("string"))
    )
    representatives = (
        joined.filter(F.col(leads_col))
        .groupBy(digest_col)
        .agg(F.min_by(row, sort_key).alias("row"))
    )
    return (
        joined.filter(F.isnull(leads_col))
        .drop(digest_col, leads_col)
        .union(representatives.select("row.*"))
    )


class _Candidates:
    """Holds the documents' distinct `texts` and the candidate `nodes`: texts that share a bucket with another text."""

    def __init__(self, docs: DataFrame, forest: Forest, block_bytes: int):
        apply_job_settings(docs.sparkSession)
        self._forest = forest
        self._block_bytes = block_bytes
        self.texts, text_count = _deduplicate_texts(docs, forest)
        members = candidate_buckets(self.texts, text_count, forest)
        buckets = members.groupBy("bucket").agg(
            F.min("node").alias("anchor"), F.count("*").alias("size")
        )
        self._members = materialize(
            skew_join(members, buckets.filter("size > 1").drop("size"), ["bucket"])
        )
        # A node's anchor is the smallest node in any of its buckets. Nodes with the same anchor are likely similar.
        anchors = self._members.groupBy("node").agg(F.min("anchor").alias("anchor"))
        anchored_texts = anchors.join(self.texts.drop("labels"), "node").withColumn(
            "first", F.struct("first_id", "digest")
        )
        join_key = F.struct(
            F.col("doc_id").cast("long").alias("first_id"),
            text_digest().alias("digest"),
        )
        keyed_docs = with_column_no_pushdown(
            docs.select("doc_id", text_or_empty().alias("text")), "first", join_key
        )
        self.nodes = materialize(
            join_findings(
                keyed_docs, anchored_texts.drop("digest"), "first", "128", "inner"
            )
            .select("node", "first_id", "copies", "weight", "anchor", "text")
            .dropDuplicates(["node"])
        ).withColumn("party", F.lit(_NO_SUBGROUP))

    def connect(self) -> DataFrame:
        """Return the component `root` of every `node` connected to a smaller one, skipping redundant comparisons.

        The first pass compares only the first block of each anchor with the other blocks, which connects most of a
        near-duplicate cluster. The second pass compares the rest, except within the large components already found.
        """
        partitioned = self._with_parts(self.nodes).withColumn(
            "party", F.expr(f"IF(part = 0, {_NO_SUBGROUP}, 0)")
        )
        partitioned, deferred_count = materialize_and_measure(
            partitioned.drop("part"), f"count_if(party != {_NO_SUBGROUP})"
        )
        roots = find_connected_components(self.summarize(partitioned), scope=())
        if not deferred_count:
            return roots
        deferred = partitioned.filter(F.col("party") != _NO_SUBGROUP).join(
            roots, "node", "left"
        )
        deferred = deferred.withColumn("root", F.coalesce("root", "node")).drop("party")
        subgroup = F.expr(
            f"IF(sum(weight) > {self._block_bytes}, root, {_NO_SUBGROUP}) AS party"
        )
        links = self.summarize(
            skew_join(deferred, deferred.groupBy("root").agg(subgroup), ["root"])
        )
        return find_connected_components(
            links.select("node", "target").union(roots), scope=()
        )

    def summarize(self, nodes: DataFrame) -> DataFrame:
        """Return each linked `node` per tile, with its similar row count (`links`) and local component root (`target`)."""
        return materialize(
            self.verify(nodes, _summarize_pairs, "node long, target long, links long")
        )

    def verify(
        self,
        nodes: DataFrame,
        build_output: Callable[[pa.Table, _SimilarPairs], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `build_output` to each tile's similar pairs. Nodes in the same subgroup (`party`) are not compared."""
        forest = self._forest
        tile_key = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }

        def verify_tile(texts: pa.Table) -> pa.Table:
            texts = texts.sort_by("node")
            return build_output(texts, _find_similar_pairs(texts, forest))

        routed = self.nodes.select("node", "first_id", "copies", "text").join(
            self._routes(nodes), "node"
        )
        tiles = routed.withColumns(tile_key).repartition(
            get_shuffle_partitions(nodes.sparkSession), *tile_key
        )
        return tiles.groupBy(*tile_key).applyInArrow(verify_tile, schema)

    def _routes(self, nodes: DataFrame) -> DataFrame:
        """Return each `node` with its `block`, once for every `other` block that may contain a candidate for it.

        Each bucket is aggregated to a range of parts per anchor, so rows are exploded only in the last step.
        """
        member_parts = materialize(
            self._members.drop("anchor").join(
                self._with_parts(nodes).drop("weight"), "node"
            )
        )
        node_blocks = member_parts.selectExpr(
            "bucket",
            "node",
            "party AS own_party",
            "xxhash64(anchor, party, part) AS block",
        )
        part_ranges = member_parts.groupBy("bucket", *_CANDIDATE_GROUP_KEY).agg(
            F.min("part").alias("first"), F.max("part").alias("last")
        )
        return (
            node_blocks.join(part_ranges, "bucket")
            .filter(f"party = {_NO_SUBGROUP} OR party != own_party")
            .groupBy("node", "block", *_CANDIDATE_GROUP_KEY)
            .agg(F.explode(F.sequence(F.min("first"), F.max("last"))).alias("part"))
            .selectExpr("node", "block", "xxhash64(anchor, party, part) AS other")
        )

    def _with_parts(self, nodes: DataFrame) -> DataFrame:
        """Hash-partition the nodes of each anchor and subgroup into as many blocks (`part`) as their size requires."""
        nodes = nodes.select("node", "weight", *_CANDIDATE_GROUP_KEY)
        part_counts = nodes.groupBy(*_CANDIDATE_GROUP_KEY).agg(
            F.ceil(F.sum("weight") / self._block_bytes).alias("parts")
        )
        return skew_join(nodes, part_counts, _CANDIDATE_GROUP_KEY).selectExpr(
            *nodes.columns, "pmod(xxhash64(node, parts), parts) AS part"
        )


def _deduplicate_texts(docs: DataFrame, forest: Forest) -> tuple[DataFrame, int]:
    """Return the distinct texts (`node` id, `digest`, `first_id`, `copies`, `weight`, `labels`) and their count."""
    labelled = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest().alias("digest"),
        F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES)).alias("weight"),
        forest.labels(text_or_empty()).alias("labels"),
    )
    agg_exprs = [
        "min(doc_id) AS first_id",
        "count(*) AS copies",
        "first(weight) AS weight",
        "first(labels) AS labels",
    ]
    texts = labelled.groupBy("digest").agg(*map(F.expr, agg_exprs))
    return materialize_and_measure(
        texts.withColumn("node", F.monotonically_increasing_id()), "count(*)"
    )


def _assign_duplicate_classes(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign a `class_id` to texts with a near or exact duplicate. `leads` flags the representative of each class."""
    components = roots.union(roots.select("root", "root").distinct())
    duplicates = (
        texts.drop("labels")
        .join(components, "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "node"))
    )
    representatives = duplicates.groupBy("root").agg(
        F.expr("min(struct(first_id IS NULL, first_id, digest)) AS leader")
    )
    return skew_join(duplicates, representatives, ["root"]).selectExpr(
        "node",
        "digest",
        "copies",
        "leader.first_id AS class_id",
        "digest = leader.digest AS leads",
    )


def _find_similar_pairs(tile: pa.Table, forest: Forest) -> _SimilarPairs:
    """Find all similar pairs between a tile's two blocks, comparing the actual shingles rather than their hashes."""
    words = WHITESPACE_TOKENIZER.split(TextBuffer.of(tile["text"]))
    shingle_tokens, offsets = build_shingles(words, forest.shingle_words)
    shingle_ids = np.unique(row_keys(*shingle_tokens), return_inverse=True)[1]
    shingles, rows = np.divmod(
        distinct(shingle_ids * len(tile) + offsets_to_run_ids(offsets)), len(tile)
    )
    set_sizes = np.bincount(rows)

    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    in_left, in_right = blocks == low, blocks == high
    doc_frequency = partial(np.bincount, shingles)
    is_shared = (
        (doc_frequency() > 1)
        & (doc_frequency(in_left[rows]) > 0)
        & (doc_frequency(in_right[rows]) > 0)
    )
    rows = rows[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    left = np.flatnonzero(in_left)
    right = np.flatnonzero(in_right)
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(tile), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T

    jaccard = intersection_sizes / (
        set_sizes[left, np.newaxis] + set_sizes[right] - intersection_sizes
    )
    is_similar = jaccard >= forest.threshold
    left_idx, right_idx = np.nonzero(
        np.triu(is_similar, 1) if low == high else is_similar
    )
    return _SimilarPairs(left[left_idx], right[right_idx], jaccard[left_idx, right_idx])


def _pairs_to_table(tile: pa.Table, links: _SimilarPairs) -> pa.Table:
    ids = tile["first_id"]
    sort_keys = ids.fill_null(2**63 - 1).to_numpy()
    is_ordered = sort_keys[links.first] <= sort_keys[links.second]
    smaller, larger = np.where(
        is_ordered, [links.first, links.second], [links.second, links.first]
    )
    return pa.table(
        {
            "doc_id": ids.take(smaller),
            "other_id": ids.take(larger),
            "jaccard": links.jaccard,
        }
    )


def _summarize_pairs(tile: pa.Table, links: _SimilarPairs) -> pa.Table:
    """Return each linked node's count of similar rows and the smallest node in its component within this tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(counts, links.first, copies[links.second])
    np.add.at(counts, links.second, copies[links.first])
    while (
        (pair_roots := roots[[links.first, links.second]])[0] != pair_roots[1]
    ).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "target": nodes[roots], "links": counts}).filter(
        counts > 0
    )
