"""Near-duplicate clustering: tensored MinHash LSH finds candidates, and exact Jaccard similarity verifies them.

Candidates are stored as bucket entries rather than expanded into all pairs. An entry has ``bucket``,
``doc_id``, ``n_shingles`` and ``reach``: the size of the largest set that could still be a near-duplicate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    posexplode,
    row_number,
    size,
    struct,
    xxhash64,
)

from meshwatch.llm.batches import map_texts, repartition_small_input
from meshwatch.llm.components import connected_components, map_to_components
from meshwatch.llm.frames import (
    Store,
    filter_by_ids,
    join_groups,
    salted_join,
    scratch_tables,
    split_by_bloom_filter,
    utf8_bytes,
    with_group_leaders,
    exclude_ids,
)
from meshwatch.llm.minhash import SimilarityConfig
from meshwatch.workspace import materialize_as_parquet

_SIGNATURES_DDL = (
    "doc_id long, n_shingles long, fingerprint binary, half_keys array<long>"
)
_SHINGLE_SETS_DDL = "doc_id long, shingles array<long>"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_bucket_size: int = 16,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``.

    Words are compared after ASCII lowercasing. A text with too few words for a shingle counts as one.
    Documents with identical shingle sets share one representative. Each bucket entry is compared with
    the bucket's leader first, and then only with entries in other components. Buckets larger than
    ``max_bucket_size`` are split by prefix filtering on the rarest shingles, with no loss of recall.

    Texts without words and rows with null ids match nothing. Duplicate input rows are preserved.
    Rows that share an id are treated as one document, with the matches of all their texts.
    """
    texts = docs.select(col("doc_id").cast("long"), utf8_bytes("text").alias("text"))
    with scratch_tables() as store:
        signatures = store(
            map_texts(
                repartition_small_input(texts), similarity.signatures, _SIGNATURES_DDL
            )
        )
        valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
        identical_sets = store(_group_identical_sets(valid_signatures))
        lsh_entries = store(
            _with_bucket_leaders(
                _build_lsh_entries(
                    exclude_ids(valid_signatures, identical_sets), similarity, store
                ),
                store,
            )
        )
        members = signatures.select(
            "doc_id", "n_shingles", col("doc_id").alias("component")
        )
        for component_map in (
            identical_sets,
            *_link(texts, lsh_entries, similarity, max_bucket_size, store),
        ):
            members = map_to_components(members, "component", component_map)
        clusters = with_group_leaders(store(members), ["component"])
        output_exprs = "leader AS component_id", "doc_id <=> leader AS kept"
        return materialize_as_parquet(
            clusters.selectExpr("doc_id", "n_shingles", *output_exprs)
        )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate with ``cluster_near_duplicates``, keeping the document with the smallest id in each cluster."""
    return exclude_ids(
        docs,
        materialize_as_parquet(
            cluster_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
        ),
    )


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    grouped = with_group_leaders(
        signatures.select("doc_id", "fingerprint"), ["fingerprint"]
    )
    return (
        grouped.where("doc_id != leader")
        .groupBy("doc_id")
        .agg(F.min("leader").alias("component"))
    )


def _link(
    texts: DataFrame,
    lsh_entries: DataFrame,
    similarity: SimilarityConfig,
    max_bucket_size: int,
    store: Store,
) -> list[DataFrame]:
    """Return component mappings to apply in order: from bucket leader matches, then from any remaining matches."""
    candidates = filter_by_ids(texts, store(lsh_entries.select("doc_id").distinct()))
    shingle_sets = store(
        map_texts(candidates, similarity.shingle_sets, _SHINGLE_SETS_DDL)
    )
    entries = _split_oversized_buckets(
        lsh_entries, shingle_sets, similarity, max_bucket_size, store
    )

    size_compatible = entries.where("doc_id != leader AND leader_shingles <= reach")
    leader_pairs = store(size_compatible.select("doc_id", "leader").distinct())
    components = store(
        connected_components(
            store(_verify_pairs(leader_pairs, shingle_sets, similarity)), store
        )
    )
    remaining_pairs = store(
        _find_candidate_pairs(entries, components, store).join(
            leader_pairs, ["doc_id", "leader"], "left_anti"
        )
    )
    if remaining_pairs.isEmpty():
        return [components]
    component_edges = map_to_components(
        map_to_components(
            _verify_pairs(remaining_pairs, shingle_sets, similarity),
            "doc_id",
            components,
        ),
        "leader",
        components,
    )
    return [components, connected_components(store(component_edges), store)]


def _build_lsh_entries(
    signatures: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build a bucket entry for each pair of a document's half-keys, skipping half-keys unique to that document."""
    half_keys = signatures.select("doc_id", explode("half_keys").alias("key"))
    doc_id_ranges = half_keys.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    singleton_keys = (
        doc_id_ranges.where("doc_id = last")
        .groupBy("doc_id")
        .agg(collect_list("key").alias("lone"))
    )
    shared_keys = coalesce(array_except("half_keys", "lone"), "half_keys").alias("keys")
    doc_keys = store(
        signatures.join(singleton_keys, "doc_id", "left")
        .select("doc_id", "n_shingles", shared_keys)
        .where("size(keys) > 1")
    )
    first_keys = doc_keys.select("*", posexplode("keys").alias("place", "first"))
    key_pairs = first_keys.select(
        "*", explode(F.slice("keys", 1, col("place"))).alias("second")
    )
    max_match_size = _max_match_size(col("n_shingles"), similarity)
    return key_pairs.select(
        xxhash64("first", "second").alias("bucket"),
        "doc_id",
        "n_shingles",
        max_match_size,
    )


def _split_oversized_buckets(
    lsh_entries: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    max_bucket_size: int,
    store: Store,
) -> DataFrame:
    """Replace buckets larger than ``max_bucket_size`` with finer prefix-filter buckets."""
    oversized_doc_ids = store(
        lsh_entries.where(col("group_size") > max_bucket_size)
        .select("doc_id")
        .distinct()
    )
    if oversized_doc_ids.isEmpty():
        return lsh_entries
    prefix_entries = _with_bucket_leaders(
        store(
            _build_prefix_entries(
                filter_by_ids(shingle_sets, oversized_doc_ids), similarity, store
            )
        ),
        store,
    )
    return _filter_small_buckets(
        lsh_entries, oversized_doc_ids, max_bucket_size, store
    ).unionByName(store(prefix_entries))


def _filter_small_buckets(
    lsh_entries: DataFrame,
    oversized_doc_ids: DataFrame,
    max_bucket_size: int,
    store: Store,
) -> DataFrame:
    """Return the entries of small buckets, excluding buckets that prefix filtering already covers.

    A bucket is covered if all of its members also belong to oversized buckets.
    """
    small_buckets = lsh_entries.where(col("group_size") <= max_bucket_size)
    covered_buckets = (
        filter_by_ids(small_buckets, oversized_doc_ids)
        .groupBy("bucket", "group_size")
        .count()
        .where("count = group_size")
    )
    return exclude_ids(small_buckets, store(covered_buckets.select("bucket")), "bucket")


def _build_prefix_entries(
    shingle_sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build an entry for each shingle that could be the rarest one a document shares with a near-duplicate.

    Implements positional prefix filtering (Xiao et al., 2008). Boilerplate is frequent and so falls
    last in the prefix order, and a document with too many unshared shingles gets no entries.
    """
    shingles = store(shingle_sets).select(
        "doc_id",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("bucket"),
    )
    shingle_counts = store(
        shingles.groupBy("bucket")
        .agg(count("*").alias("group_size"))
        .where("group_size > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("group_size"), "bucket"
    )
    max_match_size = _max_match_size(row_number().over(frequency_window), similarity)
    entries = join_groups(shingles, shingle_counts, "bucket").select(
        "bucket", "doc_id", col("n_shingles").cast("long"), max_match_size
    )
    return entries.where(100 * col("reach") >= similarity.percent * col("n_shingles"))


def _max_match_size(overlap: Column, similarity: SimilarityConfig) -> Column:
    """Return the largest set size that meets the Jaccard threshold with ``overlap`` shingles in common."""
    max_combined_size = floor(
        overlap.cast("long") * (100 + similarity.percent) / similarity.percent
    )
    return (max_combined_size - col("n_shingles")).alias("reach")


def _with_bucket_leaders(entries: DataFrame, store: Store) -> DataFrame:
    """Add each bucket's size and leader (the entry with the largest ``reach``), dropping singleton buckets."""
    leader = F.max(struct("reach", "doc_id", "n_shingles"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("group_size"),
        leader["doc_id"].alias("leader"),
        leader["n_shingles"].alias("leader_shingles"),
    )
    return join_groups(entries, store(buckets.where("group_size > 1")), "bucket")


def _find_candidate_pairs(
    entries: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Find pairs that share a bucket and have compatible set sizes but belong to different components.

    Entries with the same component, size and ``reach`` are matched as one equivalence class, so the
    members of a large component are never compared with each other.
    """
    non_leaders = entries.where("group_size > 2 AND doc_id != leader").select(
        "bucket", "doc_id", "n_shingles", "reach"
    )
    labeled_entries = store(
        map_to_components(
            non_leaders.withColumn("component", col("doc_id")), "component", components
        )
    )
    spans_components = (F.min("component") != F.max("component")).alias("mixed")
    buckets = store(
        labeled_entries.groupBy("bucket")
        .agg(count("*").alias("group_size"), spans_components)
        .where("mixed")
    )
    if buckets.isEmpty():
        return entries.select("doc_id", "leader").limit(0)
    class_key = struct("bucket", "n_shingles", "component", "reach").alias("kind")
    larger_docs = store(
        join_groups(labeled_entries, buckets, "bucket").select(
            "bucket", col("doc_id").alias("leader"), class_key
        )
    )
    smaller_docs = larger_docs.where("kind.n_shingles <= kind.reach").toDF(
        "bucket", "doc_id", "class"
    )
    classes = smaller_docs.select("bucket", "class").distinct()
    matches = salted_join(larger_docs, classes, "bucket", spread_by="leader").where(
        "class < kind AND class.component != kind.component"
        " AND class.n_shingles <= kind.reach AND kind.n_shingles <= class.reach"
    )
    pairs = salted_join(
        smaller_docs, matches.select("class", "leader"), "class", spread_by="doc_id"
    )
    return pairs.select("doc_id", "leader").distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized (``doc_id``, ``leader``) pairs by the exact Jaccard similarity of their shingle sets."""
    leader_sets = split_by_bloom_filter(
        shingle_sets.toDF("leader", "theirs"), pairs, "leader"
    )[0]
    joined = salted_join(pairs, leader_sets, "leader", spread_by="doc_id").join(
        split_by_bloom_filter(shingle_sets, pairs)[0], "doc_id"
    )
    intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
    union_size = size("shingles") - intersection_size + size("theirs")
    meets_threshold = 100 * intersection_size >= similarity.percent * union_size
    return joined.where(meets_threshold).select("doc_id", "leader")
