"""Exact Jaccard similarity join on word shingles, using parity sketches. Returns connected components, not pairs.

1. Sketches are split into blocks per size band (see ``parity``). Similar texts must share blocks, so a text with
   too many unique blocks is pruned without being shuffled.
2. The remaining texts are deduplicated and joined on their rarest blocks. Each block's texts are grouped around
   the most representative one, the centre, so a text joins few candidate groups however many blocks it shares.
3. Candidate groups are verified in bounded-size tiles, with the centre replicated to each. This connects a large
   near-duplicate cluster in linear work; only texts outside its component are compared with all the group's tiles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import map_texts, text_digest, text_or_empty
from tickloom.llm.parity import PROFILE_SCHEMA, Similarity
from tickloom.operators.components import component_roots
from tickloom.operators.joins import lookup_join, bloom_prefilter
from tickloom.sources.workspace import Stage, checkpointed, staged, staging

TILE_SHINGLES = 500_000
# Fixed overhead added to each text's shingle count, so the number of texts per tile is bounded as well.
_TEXT_WEIGHT = 250
_BAND_BITS = 6


def _profile_column(similarity: Similarity) -> Column:
    return map_texts(
        similarity.profiles, PROFILE_SCHEMA, F.make_valid_utf8(text_or_empty())
    ).alias("profile")


def _find_candidate_nodes(profiles_df: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct text that shares enough blocks in some band to have a possible match."""
    bands_df = profiles_df.select("row", "digest", F.inline("bands"))
    bands_df = bands_df.withColumn(
        "sketch", F.shiftleft("row", _BAND_BITS) + F.col("band")
    )
    blocks_df = bands_df.select("sketch", F.explode("keys").alias("key"))
    key_counts_df = blocks_df.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("sketch").alias("sketch")
    )
    unique_counts_df = (
        key_counts_df.filter(F.col("holders") == 1)
        .groupBy("sketch")
        .agg(F.count("*").alias("private"))
    )
    candidates_df = bands_df.join(unique_counts_df, "sketch", "left").filter(
        F.zeroifnull("private") <= F.col("tolerance")
    )
    return candidates_df.groupBy("digest").agg(F.min("row").alias("node"))


def _join_node_texts(documents_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Join each node to its ``text``. Documents are Bloom-filtered and deduplicated before the join's single shuffle."""
    prefiltered_df = bloom_prefilter(
        documents_df.select("digest", "text"), nodes_df, ["digest"]
    )
    return (
        prefiltered_df.dropDuplicates(["digest"])
        .join(nodes_df, "digest")
        .select("node", "text")
    )


def _build_candidate_groups(
    texts_df: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Return ``centre``, ``node`` and ``weight`` rows such that any two matching nodes share a centre."""
    profiles_df = texts_df.select("node", _profile_column(similarity))
    sketches_df = stage(
        profiles_df.select("node", "profile.size", F.inline("profile.bands"))
    )
    blocks_df = sketches_df.withColumn("key", F.explode("keys")).drop("keys")
    blocks_df = lookup_join(
        blocks_df,
        blocks_df.groupBy("key").agg(F.count("*").alias("holders")),
        ["key"],
        "inner",
    )
    sketch_window = Window.partitionBy("node", "band")
    ranked_df = blocks_df.withColumns(
        {
            "rarity": F.row_number().over(sketch_window.orderBy("holders", "key")),
            "typical": F.sum("holders").over(sketch_window),
        }
    )
    is_rarest = (F.col("rarity") <= F.col("tolerance") + 1) & (F.col("holders") > 1)
    rarest_df = stage(
        ranked_df.filter(is_rarest).select("key", "node", "size", "typical")
    )
    centre = F.max(F.struct(F.col("typical") / F.col("size"), "node"))["node"]
    centres_df = (
        rarest_df.groupBy("key")
        .agg(centre.alias("centre"), F.count("*").alias("met"))
        .filter(F.col("met") > 1)
    )
    weight = (F.col("size") + _TEXT_WEIGHT).alias("weight")
    return (
        lookup_join(rarest_df, centres_df, ["key"], "inner")
        .select("centre", "node", weight)
        .distinct()
    )


def _with_shards(members_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Hash-partition each candidate group into ``shards`` roughly tile-sized parts and add each member's ``shard``."""
    shard_counts_df = members_df.groupBy("centre").agg(
        F.ceil(F.sum("weight") / tile_shingles).alias("shards")
    )
    return lookup_join(members_df, shard_counts_df, ["centre"], "inner").withColumn(
        "shard", F.pmod(F.xxhash64("node"), "shards")
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(count_col) - 1)


def _verify_tiles(
    tiles_df: DataFrame, texts_df: DataFrame, similarity: Similarity, *group_keys: str
) -> DataFrame:
    grouped = tiles_df.join(texts_df, "node").groupBy("centre", *group_keys)
    return grouped.applyInArrow(
        lambda tile: similarity.merge_components(tile), "node bigint, other bigint"
    )


def _build_intra_shard_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles that compare each shard with itself and its group's centre."""
    shard_ids = F.when(
        F.col("node") == F.col("centre"), _index_range("shards")
    ).otherwise(F.array("shard"))
    tile_columns = {
        "component": F.col("node"),
        "seeking": F.lit(True),
        "sought": F.lit(True),
    }
    return members_df.select(
        "centre", "node", F.explode(shard_ids).alias("shard")
    ).withColumns(tile_columns)


def _build_unmatched_tiles(
    members_df: DataFrame, roots_df: DataFrame, tile_shingles: int, stage: Stage
) -> DataFrame:
    """Build tiles that compare members outside their centre's component with every shard of their group."""
    labelled_df = stage(
        members_df.join(roots_df, "node", "left").withColumn(
            "component", F.coalesce("root", "node")
        )
    )
    centres_df = labelled_df.filter(F.col("node") == F.col("centre"))
    centres_df = centres_df.select(
        "centre", F.col("component").alias("main"), F.col("shards").alias("all_shards")
    )
    unmatched_df = (
        labelled_df.drop("shard", "shards")
        .join(centres_df, "centre")
        .filter(F.col("component") != F.col("main"))
    )
    batched_df = stage(
        _with_shards(unmatched_df, tile_shingles).withColumnsRenamed(
            {"shard": "batch", "shards": "batches"}
        )
    )
    probe_df = batched_df.withColumn("shard", F.explode(_index_range("all_shards")))
    target_df = lookup_join(
        labelled_df,
        batched_df.select("centre", "batches").distinct(),
        ["centre"],
        "inner",
    )
    target_df = target_df.withColumn("batch", F.explode(_index_range("batches")))
    columns = ["centre", "batch", "shard", "node", "component"]
    tiles_df = probe_df.select(*columns, F.lit(True).alias("seeking")).union(
        target_df.select(*columns, F.lit(False))
    )
    return tiles_df.withColumn("sought", ~F.col("seeking"))


def _find_component_roots(
    texts_df: DataFrame, similarity: Similarity, tile_shingles: int, stage: Stage
) -> DataFrame:
    members_df = stage(
        _with_shards(
            stage(_build_candidate_groups(texts_df, similarity, stage)), tile_shingles
        )
    )
    roots_df = component_roots(
        _verify_tiles(
            _build_intra_shard_tiles(members_df), texts_df, similarity, "shard"
        )
    )
    multi_shard_df = members_df.filter(F.col("shards") > 1)
    if multi_shard_df.isEmpty():
        return roots_df
    new_edges_df = stage(
        _verify_tiles(
            _build_unmatched_tiles(multi_shard_df, roots_df, tile_shingles, stage),
            texts_df,
            similarity,
            "batch",
            "shard",
        )
    )
    return (
        roots_df
        if new_edges_df.isEmpty()
        else component_roots(new_edges_df.union(roots_df))
    )


def group_near_duplicates(
    documents_df: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, text ``digest`` and ``kept`` per row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that document, with ties
    broken by smallest digest. Text that is null or has no words has no shingles, matches nothing and is kept.
    Duplicate rows get identical results, null ``doc_id`` values sort last, and other columns are ignored.
    Shingles are compared by 64-bit hashes. ``tile_shingles`` limits task size and does not affect the result.
    """
    documents_df = documents_df.select("doc_id", "text", text_digest().alias("digest"))
    profiles_df = documents_df.select("doc_id", "digest", _profile_column(similarity))
    with staged(
        profiles_df.select(
            "doc_id",
            "digest",
            "profile.*",
            F.monotonically_increasing_id().alias("row"),
        )
    ) as flattened_df:
        nodes_df = checkpointed(_find_candidate_nodes(flattened_df))
        metadata_df = checkpointed(
            flattened_df.select("doc_id", "digest", F.col("size").alias("n_shingles"))
        )
    with staging() as stage:
        texts_df = stage(_join_node_texts(documents_df, nodes_df))
        roots_df = _find_component_roots(texts_df, similarity, tile_shingles, stage)
    components_df = nodes_df.join(roots_df, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    canonical_df = lookup_join(
        components_df,
        metadata_df.join(components_df, "digest").groupBy("root").agg(canonical_doc),
        ["root"],
        "inner",
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    return metadata_df.join(canonical_df, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        "digest",
        (F.col("first").isNull() | is_canonical).alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the row that ``group_near_duplicates`` keeps per group, with all its columns. Duplicate rows appear once."""
    canonical_keys_df = (
        group_near_duplicates(documents_df, similarity)
        .filter("kept")
        .select(F.struct("doc_id", "digest").alias("_identity"))
    )
    keyed_df = documents_df.withColumn(
        "_identity", F.struct("doc_id", text_digest().alias("digest"))
    )
    return (
        keyed_df.join(canonical_keys_df, "_identity", "left_semi")
        .dropDuplicates(["_identity"])
        .drop("_identity")
    )
