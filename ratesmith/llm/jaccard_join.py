"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar documents are assigned to bounded-size groups, and each group's token union is one column of the matrix. A
document's overlap with a union is an upper bound on its overlap with any member, so groups that fail the bound are
pruned (Li, Yu and Koudas, "LES3: learning-based exact set similarity search", 2021). Grouping affects only
performance, never the result.
"""

import hashlib
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratesmith.llm.components import find_connected_components
from ratesmith.llm.cores import compute_core_links, split_by_core_proximity
from ratesmith.llm.rows import join_skewed_lookup, unique_column_name
from ratesmith.llm.token_groups import (
    GROUP_COLUMNS,
    SKETCH_TOKENS,
    TokenGroup,
    fingerprint,
    single_row_batch,
)
from ratesmith.llm.words import Words, between_ascii_spaces, iter_text_chunks
from ratesmith.sources.storage import ScratchFolder, materialize

Batches = Iterator[pa.RecordBatch]

_ANCHOR_TOKENS = 4
_GROUP_BYTES = 4 << 20
_TOKEN_BYTES = 8
# Oversampling factor for pruning unmatchable documents: tokens scanned relative to the unique tokens required.
_SLICE_FACTOR = Fraction(8, 5)
_LINK_COLUMNS = ("node", "other", "links")


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(texts):
        yield from Words(chunk, between_ascii_spaces).shingle_sets(width)


def _compute_signatures(width: int, batches: Batches) -> Batches:
    for batch in batches:
        signatures = (
            (len(tokens), fingerprint(tokens), tokens[:SKETCH_TOKENS].copy())
            for tokens in _iter_shingle_sets(batch["text"], width)
        )
        signature_columns = dict(
            zip(("size", "fingerprint", "sketch"), map(pa.array, zip(*signatures)))
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("id", "digest", "bytes")}
            | signature_columns
        )


def _extract_tokens_up_to(width: int, limit: int, batches: Batches) -> Batches:
    for batch in batches:
        ids = batch["id"].to_numpy()
        for chunk in iter_text_chunks(batch["text"]):
            sets = [
                tokens[tokens <= limit]
                for tokens in Words(chunk, between_ascii_spaces).shingle_sets(width)
            ]
            token_doc_ids = np.repeat(ids[: len(sets)], list(map(len, sets)))
            ids = ids[len(sets) :]
            yield pa.record_batch({"token": np.concatenate(sets), "id": token_doc_ids})


def _build_linked_group_table(
    group: TokenGroup, threshold: Fraction, **extra_columns: object
) -> pa.Table:
    row = {
        "group": group.ids[0],
        **extra_columns,
        **group.to_row(),
        **group.links_within(threshold),
    }
    return pa.Table.from_batches([single_row_batch(row)])


def _build_group(width: int, threshold: Fraction, members: pa.Table) -> pa.Table:
    ids, row_idx = np.unique(members["id"].to_numpy(), return_index=True)
    sets = list(
        _iter_shingle_sets(members["text"].take(row_idx).combine_chunks(), width)
    )
    group = TokenGroup.of_sets(ids, members["copies"].to_numpy()[row_idx], sets)
    anchor = members["anchor"][0].as_py()
    part = members["part"][0].as_py()
    return _build_linked_group_table(
        group, threshold, anchor=anchor, part=part or 0, is_part=part is not None
    )


def _probe_groups(threshold: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            group, (tokens, token_counts) = (
                TokenGroup.from_arrow(row),
                row["shared"].values.flatten(),
            )
            pruned = group.opened_for(
                np.searchsorted(group.tokens, tokens.to_numpy()), threshold
            )
            if len(pruned.ids):
                probes = pruned.probes(token_counts.to_numpy(), threshold)
                yield single_row_batch(
                    {"group": row["group"].as_py(), **pruned.to_row(), "probes": probes}
                )


def _compare_group_pairs(threshold: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            yield pa.record_batch(
                TokenGroup.from_arrow(left).links_with(
                    TokenGroup.from_arrow(right), threshold
                )
            )


def _link_schema(column_type: str) -> str:
    return ", ".join(f"{name} {column_type}" for name in _LINK_COLUMNS)


def _prune_unmatchable_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Drop sets that have too many tokens unique to their document to reach the similarity threshold.

    Scanning one slice of the hash range finds enough unique tokens to rule out most such sets. All others are kept.
    """
    limit = min(int(_SLICE_FACTOR * (1 - threshold) * 2**63), 2**63 - 1)
    tokens = texts.select("id", "text").mapInArrow(
        partial(_extract_tokens_up_to, width, limit), "token long, id long"
    )
    token_counts = tokens.groupBy("token").agg(
        count("*").alias("holders"), F.min("id").alias("id")
    )
    unique_counts = (
        token_counts.filter(col("holders") == 1)
        .groupBy("id")
        .agg(count("*").alias("own"))
    )
    max_overlap = col("size") - coalesce("own", lit(0))
    may_link = max_overlap * threshold.denominator >= col("size") * threshold.numerator
    return (
        sets.join(unique_counts, "id", "left")
        .filter(may_link | (col("rows") > 1))
        .drop("own")
    )


def _assign_groups(
    sets: DataFrame, group_size: int, scratch: ScratchFolder
) -> DataFrame:
    """Bucket sets by ``anchor``, a hash of their smallest shared tokens, and salt large buckets with ``part``."""
    sketches = sets.select(
        "id", "digest", "copies", "bytes", explode("sketch").alias("token")
    )
    token_counts = scratch.store(
        sketches.groupBy("token").count().filter(col("count") > 1)
    )
    shared_first = sort_array(collect_list(struct(isnull("count"), "token")))
    by_set = join_skewed_lookup(sketches, token_counts, "token", "count").groupBy(
        "id", "digest", "copies", "bytes"
    )
    bucketed = scratch.store(
        by_set.agg(xxhash64(F.slice(shared_first, 1, _ANCHOR_TOKENS)).alias("anchor"))
    )

    num_parts = ceil(greatest(count("*") / group_size, F.sum("bytes") / _GROUP_BYTES))
    buckets = bucketed.groupBy("anchor").agg(
        count("*").alias("members"), num_parts.alias("parts")
    )
    assignments = join_skewed_lookup(
        bucketed, scratch.store(buckets.filter(col("parts") > 1)), "anchor", "members"
    )
    return assignments.select(
        "id", "digest", "copies", "anchor", pmod(xxhash64("id"), "parts").alias("part")
    )


def _add_probe_tokens(
    groups: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Prune each group to the tokens it shares with other groups, and add its rarest tokens as ``probes``."""
    matrix = groups.select("group", explode("tokens").alias("token"))
    token_counts = scratch.store(
        matrix.groupBy("token").count().filter(col("count") > 1)
    )
    entries = join_skewed_lookup(matrix, token_counts, "token", "count").filter(
        isnotnull("count")
    )
    shared = entries.groupBy("group").agg(
        sort_array(collect_list(struct("token", "count"))).alias("shared")
    )
    groups_with_shared = groups.drop(*_LINK_COLUMNS).join(shared, "group")
    schema = f"group long, {GROUP_COLUMNS}, probes array<long>"
    return scratch.store(
        groups_with_shared.mapInArrow(partial(_probe_groups, threshold), schema)
    )


def _explode_probes(groups: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    return groups.select(
        *(col(name).alias(f"{side}_{name}") for name in ("group", *extra_columns)),
        array_min("sizes").alias(f"{side}_smallest"),
        array_max("sizes").alias(f"{side}_largest"),
        explode("probes").alias("token"),
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    pair_columns = "left_group", "right_group"
    return (
        pairs.select(least(*pair_columns), greatest(*pair_columns))
        .toDF(*pair_columns)
        .distinct()
    )


def _filter_pairs_by_size(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    def meets_size_ratio(max_col: str, min_col: str) -> Column:
        return (
            col(max_col) * threshold.denominator >= col(min_col) * threshold.numerator
        )

    may_link = meets_size_ratio("left_largest", "right_smallest") & meets_size_ratio(
        "right_largest", "left_smallest"
    )
    return _deduplicate_pairs(pairs.filter(may_link))


def _find_candidate_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return size-compatible group pairs that share a probe token. No other pair can contain a link."""
    pairs = _explode_probes(groups, "left").join(
        _explode_probes(groups, "right"), "token"
    )
    return _filter_pairs_by_size(pairs.filter("left_group < right_group"), threshold)


def _find_cross_label_pairs(
    groups: DataFrame, labels: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return candidate pairs among the groups in ``labels``, without generating pairs with the same ``label``."""
    labelled = scratch.store(
        groups.select("group", "sizes", "probes").join(labels, "group")
    )
    left, right = (
        _explode_probes(labelled, side, "label") for side in ("left", "right")
    )
    token_labels = left.select("token", "left_label").distinct()
    label_pairs = token_labels.join(
        token_labels.toDF("token", "right_label"), "token"
    ).filter("left_label < right_label")
    pairs = label_pairs.join(left, ["token", "left_label"]).join(
        right, ["token", "right_label"]
    )
    return _filter_pairs_by_size(pairs, threshold)


def _find_cross_component_pairs(
    groups: DataFrame, roots: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return candidate pairs, without generating pairs whose members are all in the same component."""
    members = groups.select("group", explode("ids").alias("node")).join(
        roots, "node", "left"
    )
    min_root, max_root = (
        agg_func(coalesce("root", "node")) for agg_func in (F.min, F.max)
    )
    same_root = min_root == max_root
    label = struct(
        same_root.alias("is_whole"),
        when(same_root, min_root).otherwise(col("group")).alias("id"),
    )
    return _find_cross_label_pairs(
        groups, members.groupBy("group").agg(label.alias("label")), threshold, scratch
    )


def _find_cross_core_pairs(
    groups: DataFrame, near_core: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return candidate pairs, without generating pairs of ``near_core`` groups that share a core."""
    cores = near_core.select("group", col("core").alias("label"))
    pairs = _explode_probes(groups.join(cores, "group", "left_anti"), "left").join(
        _explode_probes(groups, "right"), "token"
    )
    non_core_pairs = _filter_pairs_by_size(
        pairs.filter("left_group != right_group"), threshold
    )
    return non_core_pairs.union(
        _find_cross_label_pairs(groups, cores, threshold, scratch)
    )


def _compute_inter_group_links(
    groups: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    def select_join_side(side: str) -> DataFrame:
        return groups.drop("probes").select(
            col("group").alias(f"{side}_group"), struct("*").alias(side)
        )

    joined = pairs.join(select_join_side("left"), "left_group").join(
        select_join_side("right"), "right_group"
    )
    return joined.select("left", "right").mapInArrow(
        partial(_compare_group_pairs, threshold), _link_schema("long")
    )


def _get_intra_group_links(groups: DataFrame) -> DataFrame:
    return groups.select(inline(arrays_zip(*_LINK_COLUMNS)))


def _compact_groups(
    partial_groups: DataFrame,
    group_size: int,
    threshold: Fraction,
    scratch: ScratchFolder,
) -> DataFrame:
    """Merge the partial groups of each anchor bucket back into full-size groups."""

    def merge_groups(rows: pa.Table) -> pa.Table:
        return _build_linked_group_table(
            TokenGroup.merged(list(map(TokenGroup.from_arrow, rows.to_struct_array()))),
            threshold,
        )

    num_parts = ceil(
        greatest(count("*") / group_size, F.sum("size") * _TOKEN_BYTES / _GROUP_BYTES)
    )
    by_anchor = partial_groups.select("anchor", explode("sizes").alias("size")).groupBy(
        "anchor"
    )
    buckets = scratch.store(
        by_anchor.agg(count("*").alias("members"), num_parts.alias("parts"))
    )
    reassigned = join_skewed_lookup(
        partial_groups, buckets, "anchor", "members"
    ).withColumn("part", pmod("part", "parts"))
    schema = f"group long, {GROUP_COLUMNS}, {_link_schema('array<long>')}"
    return scratch.store(
        reassigned.groupBy("anchor", "part").applyInArrow(merge_groups, schema)
    )


def _compute_roots_and_degrees(
    groups: DataFrame, group_size: int, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return each node's degree and component root as ``(node, links, root)``.

    Members of a large bucket that are close to its core do not need to be compared with each other. All other
    candidate group pairs are compared.
    """
    parts = groups.filter("is_part").drop(*_LINK_COLUMNS)
    if parts.isEmpty():
        pruned = _add_probe_tokens(groups, threshold, scratch)
        known_links = _get_intra_group_links(groups)
        pairs = _find_candidate_pairs(pruned, threshold)
    else:
        near_core, partial_groups = split_by_core_proximity(parts, threshold, scratch)
        compacted = _compact_groups(partial_groups, group_size, threshold, scratch)
        non_core = compacted.union(
            groups.filter("NOT is_part").select(compacted.columns)
        )
        non_core_data = non_core.drop(*_LINK_COLUMNS)
        pruned = _add_probe_tokens(
            non_core_data.union(near_core.select(non_core_data.columns)),
            threshold,
            scratch,
        )
        known_links = _get_intra_group_links(non_core).unionByName(
            compute_core_links(near_core, scratch)
        )
        pairs = _find_cross_core_pairs(pruned, near_core, threshold, scratch)
    links = scratch.store(
        known_links.unionByName(_compute_inter_group_links(pruned, pairs, threshold))
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    return degrees.join(find_connected_components(links, scratch), "node", "left")


def _compute_roots(
    groups: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> DataFrame:
    """Return ``(node, root)``, comparing only the group pairs that could still merge two components.

    The first pass compares a large bucket's parts along a binary tree, and its part 0 with other buckets. This
    usually connects the bucket into one component. A second pass compares all unresolved candidate pairs.
    """
    pruned = _add_probe_tokens(groups, threshold, scratch)
    group_keys = groups.select("group", "anchor", "part")
    child_parts = group_keys.filter(col("part") > 0)
    parent_keys = child_parts.select(
        col("group").alias("right_group"), "anchor", shiftright("part", 1).alias("part")
    )
    tree_pairs = _deduplicate_pairs(
        parent_keys.join(
            group_keys.withColumnRenamed("group", "left_group"), ["anchor", "part"]
        )
    )
    initial_pairs = scratch.store(
        _find_candidate_pairs(
            pruned.join(child_parts, "group", "left_anti"), threshold
        ).union(tree_pairs)
    )
    roots = find_connected_components(
        _get_intra_group_links(groups).unionByName(
            _compute_inter_group_links(pruned, initial_pairs, threshold)
        ),
        scratch,
    )
    if child_parts.isEmpty():
        return roots
    remaining_pairs = scratch.store(
        _find_cross_component_pairs(pruned, roots, threshold, scratch).subtract(
            initial_pairs
        )
    )
    if remaining_pairs.isEmpty():
        return roots
    new_links = _compute_inter_group_links(pruned, remaining_pairs, threshold).select(
        "node", "other"
    )
    return find_connected_components(
        new_links.union(roots.select("node", "root")), scratch
    )


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    count_links: bool = True,
    group_size: int = 512,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``n_links`` for each integer id.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of
    ``shingle_words``-word shingles, or by a single shingle if it is shorter. Shingles are compared by 63-bit hash.
    Two documents are linked if their Jaccard similarity is greater than or equal to ``similarity``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts direct links, including
    exact duplicates.

    Identical sets are processed once. Distinct but similar sets are bucketed and split into groups of about
    ``group_size``, which are compared as matrices, so document pairs are never materialized. Sets close enough to
    their bucket's common core are guaranteed to link and are counted without comparison. Each group of remaining
    sets costs one matrix product per group in the bucket. With ``count_links=False``, ``n_links`` is omitted and
    groups already in the same component are not compared; the components are unchanged.

    Text that is null or has no words has no shingles or links, and long text is not truncated. Rows with a null id
    are dropped. Rows that share an id are treated as one document, and one of their texts is chosen
    deterministically. Other columns are ignored, and empty input produces empty output.
    """
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or shingle_words < 1 or group_size < 1:
        raise ValueError(
            "similarity must lie in (0, 1], and shingle_words and group_size must be positive"
        )
    texts = documents.filter(isnotnull(key)).select(
        col(key).cast("long").alias("id"),
        xxhash64(text).alias("digest"),
        octet_length(text).alias("bytes"),
        col(text).alias("text"),
    )
    with ScratchFolder(documents.sparkSession) as scratch:
        schema = "id long, digest long, bytes int, size long, fingerprint string, sketch array<long>"
        by_id = texts.mapInArrow(
            partial(_compute_signatures, shingle_words), schema
        ).groupBy("id")
        deduplicated = by_id.agg(
            F.max(struct("digest", "bytes", "size", "fingerprint", "sketch")),
            count("*"),
        )
        signatures = scratch.store(
            deduplicated.toDF("id", "chosen", "rows").select("id", "rows", "chosen.*")
        )

        by_set = signatures.filter(col("size") > 0).groupBy("fingerprint")
        canonical = by_set.agg(
            F.min(struct("id", "rows", "digest", "bytes", "size", "sketch")), count("*")
        )
        sets = scratch.store(
            canonical.toDF("fingerprint", "first", "copies").select(
                "fingerprint", "copies", "first.*"
            )
        )

        def build_group(members: pa.Table) -> pa.Table:
            return _build_group(shingle_words, threshold, members)

        assignments = _assign_groups(
            scratch.store(
                _prune_unmatchable_sets(texts, sets, shingle_words, threshold)
            ),
            group_size,
            scratch,
        )
        grouped = (
            texts.drop("bytes")
            .join(assignments, ["id", "digest"])
            .groupBy("anchor", "part")
        )
        schema = f"group long, anchor long, part long, is_part boolean, {GROUP_COLUMNS}, {_link_schema('array<long>')}"
        groups = scratch.store(grouped.applyInArrow(build_group, schema))

        if count_links:
            roots = _compute_roots_and_degrees(groups, group_size, threshold, scratch)
        else:
            roots = _compute_roots(groups, threshold, scratch)
        set_components = sets.select(
            "fingerprint", "copies", col("id").alias("node")
        ).join(roots, "node", "left")
        n_links = coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1
        return materialize(
            join_skewed_lookup(
                signatures, scratch.store(set_components), "fingerprint", "copies"
            ).select(
                col("id").alias(key),
                col("size").alias("n_shingles"),
                coalesce("root", "node", "id").alias("component_id"),
                *([n_links.alias("n_links")] if count_links else []),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` component, preserving all columns.

    Rows that share an id are deduplicated to one row. Rows with a null id are all kept.
    """
    components = jaccard_components(
        documents, shingle_words, similarity, count_links=False, key=key, text=text
    )
    duplicate_ids = components.filter(col(key) != col("component_id")).select(key)
    rank_col = unique_column_name(documents, "place")
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(desc(xxhash64(text)))
    )
    ranked = (
        documents.filter(isnotnull(key))
        .join(duplicate_ids, key, "left_anti")
        .withColumn(rank_col, row_number)
    )
    return documents.filter(isnull(key)).unionByName(
        ranked.filter(col(rank_col) == 1).drop(rank_col)
    )
