"""An exact Jaccard self-join of documents on word shingles, using T-occurrence search.

1. Documents with the same shingle set become one node, so duplicates are never compared.
2. Each node is indexed by a prefix of its rarest shingles and stays in the shortest of those
   posting lists. Two similar nodes still share a list, while most other nodes are pruned entirely.
3. Lists with the same first node form a cell. Large cells are split into tiles of bounded size.
4. Each tile builds an inverted index of its nodes' full sets and runs DivideSkip for each node. It
   emits link counts per node and a spanning forest, never the pairs themselves.
5. The forests are merged into connected components.

Counting the links in a large cluster of near-duplicates requires comparing every pair. Finding
components does not: a chain of tiles connects such a cluster, and only the nodes left unconnected
are then compared with the whole cell. Both approaches give the same components.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components, relabel_nodes
from fareline.llm.frames import (
    digest,
    apply_preserving_columns,
    bloom_prefilter,
    temp_column_name,
    sanitize_text,
    with_udf_fields,
    skew_join_totals,
)
from fareline.llm.shingles import NUM_COUNTERS, PROFILE_SCHEMA, Shingling
from fareline.llm.tiles import (
    route_unconnected_members,
    route_to_all_parts,
    route_to_adjacent_parts,
    search_tiles,
)
from fareline.sources.scratch import Materializer, materialize, workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SHINGLES_PER_PART = 400_000


def _row_key() -> Column:
    return digest(F.concat(F.format_string("%s:", "doc_id"), sanitize_text()))


def _estimate_shingle_frequencies(texts: DataFrame, shingling: Shingling) -> np.ndarray:
    """Estimate how often shingles recur in the corpus, as one log-scaled byte per counter."""
    partial_counts = texts.select("text").mapInArrow(
        shingling.count_recurrences, "counter bigint, recurrences bigint"
    )
    counters, totals = (
        partial_counts.groupBy("counter").sum("recurrences").toArrow().columns
    )
    counts = np.zeros(NUM_COUNTERS)
    counts[counters.to_numpy()] = totals.to_numpy()
    return (2 * np.log2(1 + np.maximum(counts - np.median(counts), 0))).astype(np.uint8)


def _prune_postings(nodes: DataFrame) -> DataFrame:
    """Return the postings left after removing each node from its ``assured - 1`` longest lists.

    Similar nodes share at least ``assured`` lists, so both remain in the first shared list.
    """
    postings = nodes.select("node", F.explode("prefix").alias("shingle"))
    list_lengths = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    sorted_lists = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    shared = (
        skew_join_totals(postings, list_lengths, "shingle")
        .groupBy("node")
        .agg(sorted_lists.alias("lists"))
    )
    num_to_keep = F.greatest(F.array_size("lists") - F.col("assured") + 1, F.lit(0))
    return shared.join(nodes.select("node", "n_shingles", "assured"), "node").select(
        "node",
        "n_shingles",
        F.explode(F.slice("lists", 1, num_to_keep)).alias("shingle"),
    )


def _members(postings: DataFrame) -> DataFrame:
    """Return one row per candidate node and cell, along with the node's earlier cells."""
    shingle_cells = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.count("*").alias("n")
    )
    assigned = skew_join_totals(
        postings, shingle_cells.filter(F.col("n") > 1), "shingle"
    )
    cells = F.sort_array(F.collect_set("cell")).alias("cells")
    return (
        assigned.groupBy("node", "n_shingles")
        .agg(cells)
        .select("*", F.posexplode("cells").alias("rank", "cell"))
        .withColumns(
            {"earlier_cells": F.slice("cells", 1, F.col("rank")), "root": F.col("node")}
        )
        .drop("cells", "rank")
    )


def _sets(texts: DataFrame, nodes: DataFrame, shingling: Shingling) -> DataFrame:
    """Compute each node's full shingle set from one representative text."""
    node_texts = (
        bloom_prefilter(texts.drop("doc_id"), nodes, "key")
        .dropDuplicates(["key"])
        .join(nodes, "key")
    )
    sets = with_udf_fields(
        node_texts, shingling.packed_sets, "shingles binary", F.col("text")
    )
    return sets.drop("key", "text")


def _count_links(
    sets: DataFrame,
    members: DataFrame,
    shingling: Shingling,
    shingles_per_part: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return each linked node's ``component`` and its number of ``links`` to other nodes' rows."""
    routes = route_to_all_parts(members, shingles_per_part)
    matches = checkpoint(search_tiles(sets, routes, shingling, every_link=True))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    return connected_components(matches.select("node", "root"), checkpoint).join(
        link_counts, "node"
    )


def _find_components(
    sets: DataFrame,
    members: DataFrame,
    shingling: Shingling,
    shingles_per_part: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Find each linked node's ``component`` without comparing all pairs within a cluster."""

    def find_edges(routes: DataFrame) -> DataFrame:
        return checkpoint(
            search_tiles(sets, routes, shingling, every_link=False).select(
                "node", "root"
            )
        )

    adjacent_routes = route_to_adjacent_parts(
        route_to_all_parts(members, shingles_per_part)
    )
    labels = checkpoint(connected_components(find_edges(adjacent_routes), checkpoint))
    remaining_routes = checkpoint(
        route_unconnected_members(
            relabel_nodes(members, "root", labels), shingles_per_part
        )
    )
    if remaining_routes.isEmpty():
        return labels
    merged = connected_components(
        relabel_nodes(find_edges(remaining_routes), "node", labels), checkpoint
    )
    return relabel_nodes(labels, "component", merged).union(merged).distinct()


def _similarity_self_join(
    docs: DataFrame,
    shingle_size: int,
    similarity: float,
    shingles_per_part: int,
    count_links: bool,
) -> DataFrame:
    """Return the results per distinct (id, text) pair, flagging each component's representative."""
    if shingle_size < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    shingling = Shingling(shingle_size, Fraction(similarity).limit_denominator())
    texts = docs.select(
        _row_key().alias("key"), "doc_id", sanitize_text().alias("text")
    )
    profile = partial(
        shingling.profile, _estimate_shingle_frequencies(texts, shingling)
    )
    # Fall back to the row key so that texts without words are not treated as duplicates.
    fingerprint = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        F.col("key")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")

    with workspace(docs.sparkSession) as checkpoint:
        profiles = with_udf_fields(texts, profile, PROFILE_SCHEMA, F.col("text")).drop(
            "text"
        )
        profiles = checkpoint(profiles.withColumn("fingerprint", fingerprint))
        nodes = checkpoint(
            profiles.groupBy("fingerprint")
            .agg(
                F.min(sort_key).alias("first"),
                F.count("*").alias("copies"),
                *(
                    F.first(name).alias(name)
                    for name in ("n_shingles", "prefix", "assured")
                ),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        members = checkpoint(_members(checkpoint(_prune_postings(nodes))))
        candidates = nodes.join(
            members.filter(F.array_size("earlier_cells") == 0), "node", "semi"
        )
        candidates = checkpoint(
            candidates.select("node", "first.key", "n_shingles", "copies")
        )
        sets = checkpoint(_sets(texts, candidates, shingling))
        search = _count_links if count_links else _find_components
        labels = search(sets, members, shingling, shingles_per_part, checkpoint)

        num_duplicates = F.when(F.col("n_shingles") > 0, F.col("copies") - 1).otherwise(
            0
        )
        link_cols = (
            {"n_links": F.zeroifnull("links") + num_duplicates} if count_links else {}
        )
        labelled = checkpoint(
            nodes.join(labels, "node", "left")
            .withColumns({"component": F.coalesce("component", "node"), **link_cols})
            .select("fingerprint", "first", "component", *link_cols)
        )
        representatives = labelled.groupBy("component").agg(
            F.min("first").alias("head")
        )
        distinct_docs = profiles.select("key", "fingerprint", "n_shingles").distinct()
        is_representative = (F.col("key") == F.col("head.key")).alias("is_head")
        return materialize(
            distinct_docs.join(
                skew_join_totals(labelled, representatives, "component"), "fingerprint"
            )
            .withColumn("component_id", F.col("head.doc_id"))
            .select("key", is_representative, "n_shingles", "component_id", *link_cols)
        )


def link_similar_documents(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    shingles_per_part: int = SHINGLES_PER_PART,
    count_links: bool = True,
) -> DataFrame:
    """Link the rows whose shingle sets have a Jaccard index of at least ``similarity``.

    A-Z are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_size`` words is one shingle. Shingles are compared by 64-bit hashes. Each row is
    returned with ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its connected
    component, including its own) and ``n_links`` (the number of other rows linked to it).

    A text that is null or has no words has no shingles and no links. Repeated rows are linked like
    any other duplicates, but rows that share only an id are not. A row with a null id can be
    linked, but ``component_id`` is null only if every id in the component is null.

    Args:
        shingles_per_part: A task compares two parts of about this size at a time. It does not
            change the result.
        count_links: If false, ``n_links`` is omitted. The components are the same, and the cost of
            a cluster of near-duplicates is linear rather than quadratic in its size.
    """
    join_key = temp_column_name()
    results = _similarity_self_join(
        docs, shingle_size, similarity, shingles_per_part, count_links
    )
    results = results.drop("is_head").withColumnRenamed("key", join_key)
    return (
        docs.drop(*results.columns)
        .withColumn(join_key, _row_key())
        .join(results, join_key)
        .drop(join_key)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep one unmodified row from each component found by ``link_similar_documents``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and a hash of the text breaks
    ties. Among rows with the same id and text, an arbitrary one is kept.
    """
    components = _similarity_self_join(
        docs, shingle_size, similarity, SHINGLES_PER_PART, count_links=False
    )
    representatives = components.filter("is_head").select("key")

    def keep_representatives(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("key", _row_key())
            .dropDuplicates(["key"])
            .join(representatives, "key", "semi")
        )

    return apply_preserving_columns(docs, keep_representatives)
