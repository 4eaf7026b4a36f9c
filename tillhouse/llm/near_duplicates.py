"""Near-duplicate detection with a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Identical shingle sets are deduplicated first. Each set then descends several independent trees whose nodes split on
selected MinHash tokens, so similar sets tend to reach the same nodes. Small nodes are compared exhaustively, first by
signature and then on the full sets. Large nodes are split again.

A dense cluster of near duplicates would never split, so each member of a large node is first compared with one pivot,
which connects such a cluster in linear time. After that, only members outside a node's largest component act as
*probes*: they are compared with all other members, and nodes without probes are skipped. Comparisons run in tiles of
bounded size.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.chosen_paths import LEVELS_PER_STEP, MAX_DEPTH, Forest
from tillhouse.llm.frames import eager_shuffle_cleanup, split_by_ids
from tillhouse.llm.texts import annotate, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, scratch_scope

# Size limits for a `shelf`: a bucket of sets that are shuffled together because they likely share comparison candidates.
SHELF_SHINGLES, SHELF_SETS = 1 << 19, 512


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.99,
    leaf_size: int = 512
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own id.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents match if their sets of `shingle_words`-word
    shingles have a Jaccard similarity of at least `percent`; a shorter text is a single shingle. There are no false
    positives. A pair exactly at the threshold is found with probability `recall` at the maximum depth. The probability
    is much higher for more similar pairs, or when their nodes become small early, as most do.

    Null and empty texts have no shingles or matches, and long texts are not truncated. Rows with the same id share
    their matches and result. A row with a null id has no matches or component, and is kept.
    """
    forest = Forest.for_recall(shingle_words, percent, recall)
    spark = documents.sparkSession
    with scratch_scope(spark) as persist_result, eager_shuffle_cleanup(spark):
        sketches = materialize(
            annotate(
                documents,
                forest.sketch,
                "n_shingles long, print binary, signature binary",
            )
        )
        eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        eligible = eligible.withColumn("id", col("doc_id").cast("long"))
        shingle_sets = materialize(
            eligible.groupBy("print", "n_shingles", "signature").agg(
                F.min("id").alias("id")
            )
        )
        canonical_ids = shingle_sets.select("print", col("id").alias("original"))
        exact_edges = skew_join(
            eligible.select("print", "id"), canonical_ids, "print"
        ).select("id", "original")
        similarity_edges = _SimilarityJoin(
            documents, shingle_sets, forest, leaf_size
        ).links()
        components = connected_components(
            similarity_edges.union(exact_edges)
        ).withColumnRenamed("node", "doc_id")
        labelled = sketches.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        component_id = coalesce("least", "doc_id").alias("component_id")
        return persist_result(
            labelled.select(
                "doc_id",
                "n_shingles",
                component_id,
                col("least").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document per cluster found by `find_near_duplicates`, preserving all columns."""
    return split_by_ids(
        documents, find_near_duplicates(documents, **options).filter(~col("kept"))
    )[1]


class _SimilarityJoin:
    """A self-join of materialized shingle sets (id, n_shingles, signature). Node members are (`node`, `id`) rows."""

    def __init__(
        self,
        documents: DataFrame,
        shingle_sets: DataFrame,
        forest: Forest,
        leaf_size: int,
    ):
        self._documents = documents
        self._sets = shingle_sets
        self._forest = forest
        self._leaf_size = leaf_size

    def links(self) -> DataFrame:
        """Return id pairs that form the same connected components as the verified matches."""
        roots = sequence(lit(1).cast("long"), lit(self._forest.trees).cast("long"))
        members = self._descend(self._sets.withColumn("nodes", roots))
        large_node_members = members.filter(col("size") > self._leaf_size).withColumn(
            "component", col("id")
        )
        if large_node_members.isEmpty():
            all_pairs_columns = {
                "component": col("id"),
                "probes": lit(True),
                "probing": col("size"),
            }
            return self._compare(members.withColumns(all_pairs_columns))
        pivot_probe_columns = {"probes": col("id") == col("pivot"), "probing": lit(1)}
        components = connected_components(
            self._compare(large_node_members.withColumns(pivot_probe_columns))
        ).toDF("id", "least")
        return components.union(
            self._compare(union_by_name(self._leaves(members, components)))
        )

    def _descend(self, paths: DataFrame) -> DataFrame:
        """Assign each set to descendants of its `nodes` and return the members with their node's `size` and `pivot`.

        Singleton nodes are dropped, and small nodes with identical members are deduplicated.
        """
        inputs = paths.select("id", "signature", "nodes")
        members = materialize(
            map_batches(inputs, self._forest.descend, "node long, id long")
        )
        nodes = members.groupBy("node").agg(
            count("*").alias("size"),
            F.min("id").alias("pivot"),
            bit_xor(xxhash64("id")).alias("roster"),
        )
        dedup_key = when(col("size") <= self._leaf_size, col("roster")).otherwise(
            col("node")
        )
        distinct_nodes = (
            nodes.filter(col("size") > 1)
            .groupBy(dedup_key, "size", "pivot")
            .agg(F.min("node").alias("node"))
        )
        return materialize(
            skew_join(members, distinct_nodes.select("node", "size", "pivot"), "node")
        )

    def _leaves(self, members: DataFrame, components: DataFrame) -> Iterator[DataFrame]:
        """At each step, yield the members of nodes that have at most `leaf_size` probes or are at the maximum depth."""
        for depth in range(LEVELS_PER_STEP, MAX_DEPTH + 1, LEVELS_PER_STEP):
            unresolved = materialize(_filter_multi_component_nodes(members, components))
            is_leaf = (col("probing") <= self._leaf_size) | lit(depth == MAX_DEPTH)
            yield unresolved.filter(is_leaf)
            if unresolved.filter(~is_leaf).isEmpty():
                return
            paths = (
                unresolved.filter(~is_leaf)
                .groupBy("id")
                .agg(collect_set("node").alias("nodes"))
            )
            members = self._descend(paths.join(self._sets, "id"))

    def _compare(self, members: DataFrame) -> DataFrame:
        """Match each node's probes (flagged by `probes`, counted by `probing`) against all of its members."""
        tiled = _replicate_to_tiles(
            members.join(self._shelved(members), "id"), self._leaf_size
        )
        member = struct("id", "component", "shelf", "is_row", "is_column", "signature")
        tiles = (
            tiled.groupBy("node", "tile")
            .agg(collect_list(member).alias("members"))
            .select("members")
        )
        candidates = map_batches(
            tiles, self._forest.screen, "low long, high long, ids array<long>"
        )
        id_lists = candidates.groupBy("low", "high").agg(
            array_distinct(flatten(collect_list("ids"))).alias("ids")
        )
        candidate_ids = materialize(
            id_lists.select("low", "high", explode("ids").alias("doc_id"))
        )
        texts = split_by_ids(self._documents.select("doc_id", "text"), candidate_ids)[
            0
        ].distinct()
        member = struct(col("doc_id").cast("long").alias("id"), "text")
        groups = (
            candidate_ids.join(texts, "doc_id")
            .groupBy("low", "high")
            .agg(collect_list(member).alias("members"))
        )
        return map_batches(
            groups.select("members"), self._forest.confirm, "id long, other long"
        )

    def _shelved(self, members: DataFrame) -> DataFrame:
        """Return each member's `signature` and bucket (`shelf`). Sets with the same minimum pivot share a few buckets."""
        anchored = (
            members.groupBy("id")
            .agg(F.min("pivot").alias("anchor"))
            .join(self._sets, "id")
        )
        capacity_fraction = greatest(
            col("n_shingles") / SHELF_SHINGLES, lit(1 / SHELF_SETS)
        )
        anchored = materialize(
            anchored.select(
                "id", "anchor", "signature", capacity_fraction.alias("room")
            )
        )
        bucket_counts = anchored.groupBy("anchor").agg(
            ceil(F.sum("room")).alias("shelves")
        )
        bucket_id = xxhash64("anchor", pmod(xxhash64("id"), "shelves"))
        return skew_join(anchored, bucket_counts, "anchor").select(
            "id", "signature", bucket_id.alias("shelf")
        )


def _filter_multi_component_nodes(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of nodes spanning multiple components, flagging those outside the largest one as probes."""
    labelled = (
        members.join(components, "id", "left")
        .withColumn("component", coalesce("least", "id"))
        .drop("least")
    )
    component_sizes = labelled.groupBy("node", "component").agg(count("*").alias("kin"))
    largest = component_sizes.groupBy("node").agg(
        F.max(struct("kin", "component")).alias("largest")
    )
    probe_columns = {
        "probes": col("component") != col("largest.component"),
        "probing": expr("size - largest.kin"),
    }
    flagged = skew_join(labelled, largest, "node", keys_like=members).withColumns(
        probe_columns
    )
    return flagged.filter(col("probing") > 0).drop("largest")


def _replicate_to_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each member to its tiles. A tile has about `tile_size` probes as rows and any members as columns."""
    n_rows = ceil(col("probing") / tile_size)
    n_columns = ceil(col("size") / tile_size)
    row = pmod(xxhash64("id"), n_rows)
    column = pmod(xxhash64("id"), n_columns)

    def index_range(end: Column) -> Column:
        return sequence(lit(0).cast("long"), end - 1)

    column_tiles = transform(index_range(n_rows), lambda i: i * n_columns + column)
    row_tiles = transform(index_range(n_columns), lambda j: row * n_columns + j)
    tiled = members.withColumn(
        "tile",
        explode(
            when(col("probes"), array_union(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    in_row = col("tile").between(row * n_columns, (row + 1) * n_columns - 1)
    return tiled.withColumns(
        {
            "is_row": col("probes") & in_row,
            "is_column": col("tile") % n_columns == column,
        }
    )
