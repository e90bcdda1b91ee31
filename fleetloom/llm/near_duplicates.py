"""Group near-duplicate documents with bottom-k MinHash sketches.

1. Documents are deduplicated by shingle set.
2. Sketch values form an inverted index. Similar sketches share many values, so it is enough to
   index the rarest ones of each (prefix filtering, Bayardo et al., 2007). Boilerplate therefore
   creates no long posting lists unless documents consist of little else.
3. Posting lists with the same most central member are merged into a candidate *pool*. Every
   candidate pair falls in some pool, but the pairs are never materialised.
4. Pools are split into tiles of bounded size. Within a tile, pairs are prefiltered by the sketch
   of their union and verified by exact Jaccard similarity. Only edges that merge two groups are
   emitted.
5. Connected components are computed over the edges. If a multi-tile pool still spans several
   components, members outside the largest one are compared with every other member in a second
   pass of tiles, so candidates are never capped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.batches import add_arrow_columns
from fleetloom.llm.bottom_k import SimilarityConfig, merge_similar_groups
from fleetloom.llm.joins import skew_aware_lookup_join
from fleetloom.operators.graphs import connected_components
from fleetloom.operators.joins import broadcast_if_small
from fleetloom.sources.scratch import materialise, tidy

# A block holds about this many documents, or fewer if they average over _SHINGLES_PER_SLOT shingles.
BLOCK_DOCUMENTS = 500
_SHINGLES_PER_SLOT = 600


@tidy
def near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near-duplicates and return each row's key, ``n_shingles``, ``component_id`` and ``kept``.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. A text with too few words for a
    shingle counts as one shingle. ``component_id`` is the smallest key in the row's connected
    component, and ``kept`` is true when that is the row's own key.

    Null, empty or blank text has no shingles and matches nothing. Rows with a null key also match
    nothing and are kept. Rows that share a key must be duplicates, and each gets the same result.
    Other columns are ignored, and empty input yields empty output.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    profile_schema = "n_shingles long, fingerprint binary, sketch array<long>"
    profiles = materialise(
        add_arrow_columns(
            texts, ["text"], profile_schema, lambda: similarity.profiles
        ).drop("text")
    )
    is_matchable = (F.col("n_shingles") > 0) & F.isnotnull("id")
    representative_aggs = F.min("id").alias("id"), F.first("sketch").alias("sketch")
    by_fingerprint = profiles.filter(is_matchable).groupBy("fingerprint", "n_shingles")
    representatives = materialise(
        by_fingerprint.agg(*representative_aggs, F.count("*").alias("copies"))
    )
    components = _find_duplicate_components(
        _build_candidate_pools(representatives, similarity),
        texts,
        similarity,
        block_documents,
    )

    labelled = _with_component(representatives.drop("sketch", "n_shingles"), components)
    duplicates = labelled.filter(
        (F.col("copies") > 1) | (F.col("component") != F.col("id"))
    ).drop("id")
    joined = skew_aware_lookup_join(
        profiles,
        materialise(duplicates),
        ["fingerprint"],
        weight="copies",
        spread_by="id",
    )
    component = F.coalesce(F.when(is_matchable, F.col("component")), "id")
    return joined.select(
        F.col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **options
) -> DataFrame:
    """Return the rows ``near_duplicates`` keeps, with the input schema, deduplicated by non-null key."""
    labelled = near_duplicates(docs, key=key, **options).filter(F.isnotnull(key))
    key_stats = labelled.groupBy(key).agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialise(key_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    deduplicated = docs.join(
        broadcast_if_small(affected_keys.select(key)), key, "left_anti"
    )
    if not (duplicate_keys := affected_keys.filter("kept").select(key)).isEmpty():
        representatives = docs.join(
            broadcast_if_small(duplicate_keys), key, "left_semi"
        ).dropDuplicates([key])
        deduplicated = deduplicated.union(representatives)
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _build_candidate_pools(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members (id, n_shingles) of each ``pool``, keyed by its most central member's ID."""
    postings = representatives.select(
        "id", "n_shingles", F.explode("sketch").alias("value")
    )
    doc_frequencies = postings.groupBy("value").agg(F.count("*").alias("holders"))
    shared_values = materialise(doc_frequencies.filter(F.col("holders") > 1))
    rarest_first = (
        skew_aware_lookup_join(
            postings, shared_values, ["value"], weight="holders", spread_by="id"
        )
        .dropna()
        .groupBy("id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "value"))).value.alias(
                "shared"
            )
        )
    )
    min_overlaps = similarity.least_overlaps()
    required_overlap = F.element_at(
        F.lit(min_overlaps), F.least("n_shingles", F.lit(len(min_overlaps))).cast("int")
    )
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - required_overlap + 1, F.lit(0))
    )
    unique_fraction = 1 - F.size("shared") / F.least(
        "n_shingles", F.lit(similarity.sketch_size)
    )
    prefix_postings = materialise(
        rarest_first.select(
            "id",
            "n_shingles",
            unique_fraction.alias("own_share"),
            F.explode(prefix).alias("value"),
        )
    )
    pool_by_value = prefix_postings.groupBy("value").agg(
        F.min(F.struct("own_share", "id")).id.alias("pool"),
        F.count("*").alias("length"),
    )
    pool_by_value = materialise(pool_by_value.filter(F.col("length") > 1))
    members = skew_aware_lookup_join(
        prefix_postings, pool_by_value, ["value"], weight="length", spread_by="id"
    )
    return materialise(members.select("pool", "id", "n_shingles").dropna().distinct())


def _find_duplicate_components(
    pools: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the ``component`` of each ``id`` that matches another document in some pool."""
    ids = broadcast_if_small(materialise(pools.select("id").distinct()))
    texts = materialise(texts.join(ids, "id", "left_semi").dropDuplicates(["id"]))
    block_counts = materialise(
        pools.groupBy("pool").agg(
            _count_blocks(F.lit(True), block_size).alias("blocks")
        )
    )
    members = skew_aware_lookup_join(
        pools, block_counts, ["pool"], weight="blocks", spread_by="id"
    )

    # Replicate the central member to every block, so a pool of duplicates connects in one pass.
    n_blocks = F.col("blocks")
    own_tile = F.array(F.pmod(F.xxhash64("id"), n_blocks))
    tiles = F.when(
        F.col("id") == F.col("pool"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(own_tile)
    assignments = members.select(
        "pool", "id", F.col("id").alias("component"), tiles.alias("tiles")
    )
    components = _components_from_edges(
        _find_similarity_edges(assignments, texts, similarity)
    )

    unresolved = _filter_multi_component_pools(
        _with_component(members.filter(n_blocks > 1), components)
    )
    if unresolved.isEmpty():
        return components
    unresolved = _filter_multi_component_pools(
        _prune_isolated_members(unresolved, texts, similarity)
    )
    edges = _find_similarity_edges(
        _assign_unmerged_to_tiles(unresolved, block_size), texts, similarity
    )
    return (
        components
        if edges.isEmpty()
        else _components_from_edges(edges.union(components))
    )


def _count_blocks(condition: Column, block_size: int) -> Column:
    """Return the number of blocks needed for a group's members that satisfy ``condition``."""
    slots = F.greatest(F.col("n_shingles") / _SHINGLES_PER_SLOT, F.lit(1.0))
    return F.least(
        F.ceil(F.sum(F.when(condition, slots)) / block_size), F.count_if(condition)
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("id", "component")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def _filter_multi_component_pools(members: DataFrame) -> DataFrame:
    """Keep members of pools with several components, adding each pool's largest as ``main``."""
    members = members.select("pool", "id", "n_shingles", "component")
    component_sizes = members.groupBy("pool", "component").agg(
        F.count("*").alias("size")
    )
    pool_stats = component_sizes.groupBy("pool").agg(
        F.max(F.struct("size", "component")).component.alias("main"),
        F.sum("size").alias("size"),
        F.count("*").alias("parts"),
    )
    pool_stats = materialise(pool_stats.filter(F.col("parts") > 1).drop("parts"))
    return skew_aware_lookup_join(
        members, pool_stats, ["pool"], weight="size", spread_by="id"
    ).dropna()


def _prune_isolated_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose exact count of unique shingles rules out a match with any other member.

    Sketches cannot rule out documents that are mostly shared text but fall short of the threshold.
    """
    member_texts = texts.join(members.select("id").distinct(), "id", "left_semi")
    shingles_schema = "shingles array<long>"
    shingled = add_arrow_columns(
        member_texts,
        ["text"],
        shingles_schema,
        lambda: lambda batch: [similarity.shingle_sets(batch)],
    )
    unique_counts = (
        shingled.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    can_match = 100 * n_shared >= similarity.percent * F.col("n_shingles")
    return materialise(members.join(unique_counts, "id", "left").filter(can_match))


def _assign_unmerged_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Assign two-block tiles that pair each block outside the main component with every other block."""
    is_unmerged = F.col("component") != F.col("main")
    block_counts = members.groupBy("pool").agg(
        _count_blocks(is_unmerged, block_size).alias("open_blocks"),
        (
            _count_blocks(is_unmerged, block_size)
            + _count_blocks(~is_unmerged, block_size)
        ).alias("blocks"),
    )
    members = skew_aware_lookup_join(
        members, materialise(block_counts), ["pool"], weight="blocks", spread_by="id"
    )
    id_hash = F.xxhash64("id")
    n_unmerged_blocks = F.col("open_blocks")
    n_blocks = F.col("blocks")
    own_block = F.when(is_unmerged, F.pmod(id_hash, n_unmerged_blocks)).otherwise(
        n_unmerged_blocks + F.pmod(id_hash, n_blocks - n_unmerged_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_unmerged, n_blocks).otherwise(n_unmerged_blocks) - 1
    )
    tiles = F.transform(
        F.array_remove(paired_blocks, own_block),
        lambda other_block: F.least(own_block, other_block) * n_blocks
        + F.greatest(own_block, other_block),
    )
    return members.select("pool", "id", "component", tiles.alias("tiles"))


def _find_similarity_edges(
    assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (src, dst) between components that have similar members in the same tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        component_ids = tile["component"].combine_chunks()
        _, first_rows, old_labels = np.unique(
            np.asarray(component_ids), return_index=True, return_inverse=True
        )
        new_labels = merge_similar_groups(
            similarity.shingle_sets(tile["text"].combine_chunks()),
            old_labels,
            similarity,
        )
        merged_rows = first_rows[new_labels[first_rows] != old_labels[first_rows]]
        return pa.table(
            {
                "src": component_ids.take(merged_rows),
                "dst": component_ids.take(first_rows[new_labels[merged_rows]]),
            }
        )

    tiled_texts = texts.join(broadcast_if_small(materialise(assignments)), "id").select(
        "pool", F.explode("tiles").alias("tile"), "component", "text"
    )
    id_type = assignments.schema["component"].dataType.simpleString()
    return materialise(
        tiled_texts.groupBy("pool", "tile").applyInArrow(
            find_tile_edges, f"src {id_type}, dst {id_type}"
        )
    )
