"""Count the links in a large cluster of near duplicates without pairwise comparisons.

A cluster's core is the set of tokens shared by most members, which approximates their original text. All sets that are
close to the same core link with each other. The choice of core affects only performance, never the result.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    explode,
    first,
    inline,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from ratesmith.llm.rows import join_skewed_lookup
from ratesmith.llm.token_groups import (
    GROUP_COLUMNS,
    SKETCH_TOKENS,
    TokenGroup,
    fingerprint,
    single_row_batch,
)
from ratesmith.sources.storage import ScratchFolder

Batches = Iterator[pa.RecordBatch]


def _compute_group_cores(batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            core = TokenGroup.from_arrow(row).core()
            group_id = row["group"].as_py()
            yield single_row_batch(
                {
                    "group": group_id,
                    "members": len(row["ids"]),
                    "core": fingerprint(core),
                    "content": core,
                }
            )


def _select_dominant_cores(groups: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``(group, content)`` with the most common core that shares a sketch token with each group's own core."""
    group_cores = scratch.store(
        groups.mapInArrow(
            _compute_group_cores,
            "group long, members long, core string, content array<long>",
        )
    )
    member_count = F.sum("members").alias("members")
    cores = scratch.store(
        group_cores.groupBy("core").agg(member_count, first("content").alias("content"))
    )

    token = explode(F.slice("content", 1, SKETCH_TOKENS)).alias("token")
    top_core = F.max("leader").alias("leader")
    candidates = cores.select(
        struct("members", "core").alias("leader"), "members", token
    )
    best_by_token = scratch.store(
        candidates.groupBy("token").agg(top_core, member_count)
    )
    best_by_group = (
        join_skewed_lookup(
            group_cores.select("group", token), best_by_token, "token", "members"
        )
        .groupBy("group")
        .agg(top_core)
    )

    salt = pmod(xxhash64("group"), ceil(sqrt("leader.members")))
    salted_groups = best_by_group.select("group", "leader.core", salt.alias("salt"))
    salted_cores = salted_groups.select("core", "salt").distinct().join(cores, "core")
    return salted_groups.join(salted_cores, ["core", "salt"]).select("group", "content")


def _split_group_batches(threshold: Fraction, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_struct_array():
            group = TokenGroup.from_arrow(row)
            dominant_cores = (
                [row["content"].values.to_numpy()] if row["content"].is_valid else []
            )
            candidates = (
                (core, group.close_to(core, threshold))
                for core in [*dominant_cores, group.core()]
            )
            core, is_close = max(candidates, key=lambda candidate: candidate[1].sum())
            keys = {
                "anchor": row["anchor"].as_py(),
                "part": row["part"].as_py(),
                "core": fingerprint(core),
            }
            for flag in np.unique(is_close).tolist():
                subgroup = group.of_members(is_close == flag)
                yield single_row_batch(
                    {
                        "group": subgroup.ids[0],
                        **keys,
                        "is_close": flag,
                        **subgroup.to_row(),
                    }
                )


def split_by_core_proximity(
    groups: DataFrame, threshold: Fraction, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Split groups into two DataFrames of subgroups: the members close to a ``core``, and the remaining members."""
    schema = f"group long, anchor long, part long, core string, is_close boolean, {GROUP_COLUMNS}"
    groups_with_cores = groups.join(
        _select_dominant_cores(groups, scratch), "group", "left"
    )
    subgroups = scratch.store(
        groups_with_cores.mapInArrow(partial(_split_group_batches, threshold), schema)
    )
    return subgroups.filter("is_close"), subgroups.filter("NOT is_close")


def compute_core_links(close_groups: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``(node, other, links)`` for the links among sets that share a core, using per-core aggregates."""
    members = close_groups.select("core", inline(arrays_zip("ids", "copies"))).toDF(
        "core", "node", "copies"
    )
    agg_exprs = F.min("node").alias("other"), F.sum("copies").alias("documents")
    joined_df = join_skewed_lookup(
        members,
        scratch.store(members.groupBy("core").agg(*agg_exprs)),
        "core",
        "documents",
    )
    return joined_df.select(
        "node", "other", (col("documents") - col("copies")).alias("links")
    )
