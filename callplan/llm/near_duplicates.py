"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Identical texts collapse into one node, and each node is hashed to one bucket per MinHash band.
2. Each bucket generates a star of candidate edges from its centre to the other members, instead of all pairs.
3. Candidate edges are verified on the full shingle sets, and verified edges form connected components.
4. A star can miss a similar pair whose members are not both similar to the centre. Such pairs lie in
   components connected by rejected edges, where an exact prefix filter finds the remaining edges.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    least,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from callplan.llm.columns import digest, unique_column_name, utf8, expand_struct
from callplan.llm.joins import attach, inner_join_lookup
from callplan.llm.minhash import BandHasher, choose_bands, hash_shingles
from callplan.llm.tasks import WorkerSingleton, document_udf
from callplan.operators.components import connected_components, label_nodes
from callplan.operators.groups import Groups, left_join_lookup
from callplan.sources.scratch import materialize

# Sets that share a shingle are salted into chunks of about this size to spread hot shingles across tasks.
SETS_PER_CHUNK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    LSH bands are chosen so that the false negative rate for pairs exactly at the threshold is about ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(
                f"shingles need a word, and threshold and miss_chance lie between 0 and 1: {self}"
            )

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with ``overlap`` shared elements meet the threshold, using integer arithmetic."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            overlap.cast("long") * (numerator + denominator)
            >= (size.cast("long") + other_size) * numerator
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and a ``kept`` flag marking the group representative.

    A group is a connected component of the similarity graph, and its ``component_id`` is its smallest id.

    Null, empty or blank text has no shingles, matches nothing and is kept. Long texts are not truncated.
    Null ids sort last, and texts with the same id are ordered by hash; rows with the same id and text get
    the same result. Other columns are ignored, and empty input produces empty output.
    """
    sketches, representatives = _find_representatives(
        documents, similarity, id_column, text_column
    )
    priority = _dedup_priority(col("id"), col("text_key"))
    representative = coalesce("keeper", priority)
    return (
        Groups.of(sketches, "text_key")
        .join(sketches.drop("buckets"), representatives)
        .select(
            col("id").alias(id_column),
            "n_shingles",
            representative["id"].alias("component_id"),
            (representative == priority).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged."""
    sketches, representatives = _find_representatives(
        documents, similarity, id_column, text_column
    )
    text_key = digest(utf8(text_column))
    representative_column = unique_column_name(documents, "_keeper")
    annotated = attach(
        documents,
        text_key,
        representatives,
        representative_column,
        Groups.of(sketches, "text_key"),
    )
    representative_rows = annotated.filter(
        col(representative_column) == _dedup_priority(col(id_column), text_key)
    ).dropDuplicates([representative_column])
    return (
        annotated.filter(isnull(representative_column))
        .union(representative_rows)
        .drop(representative_column)
    )


def _dedup_priority(document_id: Column, text_key: Column) -> Column:
    """Build the deduplication sort key. The row with the smallest key in each group is kept."""
    return struct(
        document_id.isNull().alias("nameless"),
        document_id.alias("id"),
        text_key.alias("text_key"),
    )


def _find_representatives(
    documents: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and the representative (``keeper``) for each ``text_key`` in a multi-row group."""
    texts = documents.select(
        col(id_column).alias("id"), utf8(text_column).alias("text")
    )
    texts = texts.withColumn("text_key", digest(col("text")))
    sketches = materialize(_compute_sketches(texts, similarity))
    priority = _dedup_priority(col("id"), col("text_key"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("text_key")
        .agg(
            F.min(priority).alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    edges = materialize(_build_star_edges(nodes))
    endpoints = edges.select(explode(array("left", "right")).alias("node")).distinct()
    candidate_nodes = nodes.join(endpoints, "node").select("first", "node")
    candidate_texts = inner_join_lookup(
        texts.withColumn("first", priority), candidate_nodes, "first"
    ).dropDuplicates(["first"])
    shingles_udf = document_udf(
        lambda text: hash_shingles(text, similarity.shingle_words).view(np.int64),
        "array<long>",
    )
    sets = materialize(
        candidate_texts.select("node", shingles_udf("text").alias("shingles"))
    )

    labels = _find_components(edges, sets, similarity)
    grouped = left_join_lookup(nodes.drop("buckets"), labels, "node").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    grouped = grouped.withColumn("component", coalesce("component", "node"))
    representatives = Groups.of(labels, "component").totals(
        grouped, keeper=F.min("first")
    )
    return sketches, representatives.select("text_key", "keeper")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_params = choose_bands(similarity.threshold, similarity.miss_chance)
    hasher = WorkerSingleton(
        texts.sparkSession, BandHasher, *band_params, similarity.seed
    )

    def compute_sketch(text: bytes) -> tuple[int, np.ndarray]:
        shingles = hash_shingles(text, similarity.shingle_words)
        return len(shingles), hasher.get().buckets(shingles)

    return expand_struct(
        texts,
        document_udf(compute_sketch, "n_shingles long, buckets array<long>")("text"),
    ).drop("text")


def _build_star_edges(nodes: DataFrame) -> DataFrame:
    """Build candidate edges from the centre (``left``) of each bucket to its other members.

    The centre is the member whose shared buckets have the largest total size. It tends to be the text the
    others are variants of, so most edges pass verification and different bands produce the same stars.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    by_bucket = Groups.of(members, "bucket")
    collisions = inner_join_lookup(
        members,
        members.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        by_bucket,
    )
    collisions = by_bucket.pin(
        collisions.withColumn(
            "company", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    stars = by_bucket.totals(collisions, centre=F.max(struct("company", "node")))
    return (
        stars.selectExpr("centre.node AS left", "node AS right")
        .filter("left <> right")
        .distinct()
    )


def _find_components(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of every ``node`` that has a near duplicate."""
    checked_edges = materialize(_confirm(edges, sets, similarity))
    labels = connected_components(checked_edges.filter("linked"))

    rejected_edges = checked_edges.filter("NOT linked")
    for endpoint in ("left", "right"):
        rejected_edges = (
            label_nodes(rejected_edges, endpoint, labels)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    areas = connected_components(rejected_edges).selectExpr(
        "node AS component", "component AS area"
    )
    unresolved_sets = left_join_lookup(
        label_nodes(sets, "node", labels), areas, "component"
    ).filter("area IS NOT NULL")
    candidate_edges = materialize(
        _find_cross_component_edges(materialize(unresolved_sets), similarity)
    )
    if candidate_edges.isEmpty():
        return labels
    verified_edges = (
        _confirm(candidate_edges, sets, similarity)
        .filter("linked")
        .select("left", "right")
    )
    return connected_components(
        verified_edges.union(labels.select("node", "component"))
    )


def _confirm(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each materialized edge on the full shingle sets and record the result in ``linked``."""
    endpoints, pairs = ("right", "left"), edges
    for endpoint, groups in zip(
        endpoints, Groups.several(edges, *([endpoint] for endpoint in endpoints))
    ):
        pairs = groups.join(
            pairs, sets.selectExpr(f"node AS {endpoint}", f"shingles AS {endpoint}_set")
        )
    overlap = F.size(array_intersect("left_set", "right_set"))
    is_similar = similarity.is_met(overlap, F.size("left_set"), F.size("right_set"))
    return pairs.select("left", "right", is_similar.alias("linked"))


def _find_cross_component_edges(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate edges covering every similar pair across components of the same ``area``.

    Uses prefix filtering (Xiao et al., WWW 2008). Only shingles found in multiple components can contribute
    to such an overlap. With these sorted by ascending frequency, the overlap of two sets is bounded by each
    set's ``remaining`` count at their first shared shingle.
    """
    by_component, by_area = Groups.several(sets, ["component"], ["area"])
    sets = by_component.totals(sets, members=count("*"))
    postings = sets.select(
        "area",
        "node",
        struct("members", "component").alias("side"),
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    # A shingle can only be a hot key if its area is also hot.
    by_shingle = (
        Groups.of(postings, "area", "shingle")
        if by_area.hot
        else Groups(("area", "shingle"))
    )
    postings_with_stats = by_shingle.totals(
        postings, frequency=count("*"), least=F.min("side"), most=F.max("side")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        desc("frequency"), "shingle"
    )
    remaining = col("remaining")
    size = col("size")
    ranked = postings_with_stats.filter("least <> most").withColumn(
        "remaining", row_number().over(frequency_desc_window)
    )
    prefixes = ranked.filter(similarity.is_met(remaining, size, remaining)).select(
        *postings.columns, remaining
    )
    prefixes = materialize(prefixes)

    shingle_stats = prefixes.groupBy("area", "shingle").agg(
        F.min("size").alias("smallest"),
        F.min("side").alias("least"),
        F.max("side").alias("host"),
        ceil(count("*") / SETS_PER_CHUNK).alias("pieces"),
    )
    shingle_stats = materialize(shingle_stats.filter("least < host").drop("least"))
    candidates = by_shingle.join(prefixes, shingle_stats).filter(
        similarity.is_met(remaining, size, col("smallest"))
    )
    # Exclude each shingle's largest component from the probe side so its members are never paired with each other.
    probes = candidates.filter("side < host").selectExpr(
        "area",
        "shingle",
        "explode(sequence(0, pieces - 1)) AS piece",
        "(node, side, size, remaining) AS visitor",
    )
    salted_candidates = candidates.withColumn("piece", pmod(xxhash64("node"), "pieces"))
    probe = col("visitor")
    can_meet_threshold = similarity.is_met(
        least(remaining, probe["remaining"]), size, probe["size"]
    )
    pairs = probes.join(salted_candidates, ["area", "shingle", "piece"]).filter(
        (probe["side"] < col("side")) & can_meet_threshold
    )
    return pairs.select(
        probe["node"].alias("left"), col("node").alias("right")
    ).distinct()
