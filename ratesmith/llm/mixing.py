"""Mix sources to target weights using capped water-filling, full epochs and a seeded sample for the partial epoch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ratesmith.llm.rows import (
    join_skewed_lookup,
    unique_column_name,
    with_derived_columns,
)
from ratesmith.operators.ordering import Ordering, with_position
from ratesmith.sources.storage import ScratchFolder, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_PASSES = 3


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def _source_key(source: str) -> Column:
    """Build a non-null join key for a source that sorts by code point, with nulls last."""
    return coalesce(concat(lit("0"), col(source).cast("string")), lit("1"))


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        documents.select(
            col(source).alias("source"), _source_key(source).alias("key")
        ).distinct()
    )
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    weight = get(lit([float(value) for value in cycle]), cycle_index)
    return with_position(sources, ["key"]).select(
        col("source").alias(source), weight.alias("weight")
    )


def compute_water_filling_level(
    sources: DataFrame, share: float, max_epochs: int
) -> float:
    """Compute the words per unit of weight that exhaust the budget, clamping each source at ``max_epochs``."""
    cap = col("source_size") * max_epochs
    level = 0.0
    clamped_count = -1
    while True:
        is_clamped = (col("weight") > 0) & (cap <= col("weight") * level)
        totals = sources.agg(
            count_if(is_clamped).alias("clamped"),
            (
                F.sum("source_size") * float(share)
                - F.sum(when(is_clamped, cap).otherwise(0))
            ).alias("words_left"),
            F.sum(when(~is_clamped, col("weight"))).alias("weight_left"),
        ).first()
        if totals.clamped == clamped_count or not totals.weight_left:
            return level
        level = max(level, totals.words_left / totals.weight_left)
        clamped_count = totals.clamped


def _is_sampled(cutoffs: Column, size: Column, sample_hash: Column) -> Column:
    return exists(
        cutoffs,
        lambda cutoff: (size > 0)
        & (size <= cutoff["size"])
        & (sample_hash < cutoff["draw"]),
    )


def _run_sampling_pass(
    doc_groups: DataFrame, plan: DataFrame, overshoot: float, scratch: ScratchFolder
) -> DataFrame:
    """Reduce each source's ``gap`` by selecting unsampled documents that fit, ordered by sampling hash (``draw``).

    The last selection may exceed the gap by up to the fraction ``overshoot`` of its words. The sample is recorded as
    a cutoff on size and hash, so it can be applied later without storing a list of documents.
    """
    gap = col("gap")
    words = col("words")
    sample_hash = col("draw")
    max_size = gap / (1 - overshoot)
    eligible = join_skewed_lookup(doc_groups, plan, "key", "documents").filter(
        col("size").between(1, max_size)
    )
    unsampled = eligible.filter(
        ~_is_sampled(col("cutoffs"), col("size"), sample_hash)
    ).select("key", "gap", "draw", "words")
    boundary_rows = Ordering(
        scratch.store(unsampled), ["draw"], by=["key", "gap"]
    ).rows_crossing(
        lambda prev_sum, cum_sum, total: (prev_sum <= gap)
        & ((gap < cum_sum) | (cum_sum == total)),
        "words",
    )
    is_selected = col("cum_words") - overshoot * words <= gap
    new_cutoffs = boundary_rows.select(
        "key",
        struct(
            max_size.alias("size"),
            (sample_hash + is_selected.cast("long")).alias("draw"),
        ).alias("cutoff"),
        (col("cum_words") - when(is_selected, 0).otherwise(words)).alias("drawn"),
    )
    updated_columns = {
        "gap": gap - coalesce("drawn", lit(0)),
        "cutoffs": array_compact(array_append("cutoffs", col("cutoff"))),
    }
    return (
        plan.join(new_cutoffs, "key", "left")
        .withColumns(updated_columns)
        .drop("cutoff", "drawn")
    )


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``target``, full ``epochs`` and sampling ``cutoffs`` for the partial epoch."""
    with ScratchFolder(doc_sizes.sparkSession) as scratch:
        aggregates = count("*").alias("documents"), F.sum("size").alias("words")
        doc_groups = scratch.store(
            doc_sizes.groupBy("key", "draw", "size").agg(*aggregates)
        )
        totals = doc_groups.groupBy("key").agg(
            F.sum("documents").alias("documents"), F.sum("words").alias("source_size")
        )
        sources = scratch.store(
            totals.join(weights, "key", "left").fillna(0.0, ["weight"])
        )

        size = col("source_size")
        target = least(
            col("weight") * compute_water_filling_level(sources, share, max_epochs),
            (size * max_epochs).cast("double"),
        )
        epochs = coalesce(floor(try_divide(target, size)), lit(0))
        empty_cutoffs = array().cast("array<struct<size: double, draw: long>>")
        plan = sources.withColumns(
            {
                "target": target,
                "epochs": epochs,
                "gap": target - epochs * size,
                "cutoffs": empty_cutoffs,
            }
        )
        for overshoot in [0.0] * (_SAMPLING_PASSES - 1) + [0.5]:
            plan = _run_sampling_pass(
                doc_groups.drop("documents"), scratch.store(plan), overshoot, scratch
            )
        return materialize(plan)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``repeats`` and ``taken`` (size times repeats) to every document.

    The budget, ``share`` times the total size, is allocated to sources by their ``weight`` in ``weights``. Each target
    is capped at ``max_epochs`` times the source size. The excess is redistributed by weight, or left unused if no
    source has capacity. Every document is repeated once per full epoch of its source. The partial epoch is a seeded
    sample of whole documents, and later passes fill any shortfall with smaller ones. The result is independent of
    row order and partitioning.

    ``size`` defaults to the uncapped word count of ``text``. Null, empty or negative sizes count as 0, and those rows
    are never selected. Null is treated as a separate source. Sources without a positive weight get no budget, and
    weights are summed for a source listed more than once. Rows with the same source, id (including null) and size
    are all counted and are sampled together. Empty input returns an empty DataFrame.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    size = greatest((word_count("text") if size is None else size).cast("long"), lit(0))
    source_key = _source_key(source)

    def compute_sample_hash(doc_size: Column) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), key, doc_size), 2)

    def build_sampling_columns(doc_size: Column) -> dict[str, Column]:
        return {
            "key": source_key,
            "draw": compute_sample_hash(doc_size),
            "size": doc_size,
        }

    positive_weights = weights.filter(col("weight") > 0).groupBy(
        source_key.alias("key")
    )
    plan = _plan_sources(
        with_derived_columns(documents, size, build_sampling_columns).select(
            "key", "draw", "size"
        ),
        positive_weights.agg(F.sum("weight").cast("double").alias("weight")),
        share,
        max_epochs,
    )

    key_name = unique_column_name(documents, "source")
    plan_name = unique_column_name(documents, "plan")
    lookup = plan.select(col("key").alias(key_name), struct("*").alias(plan_name))
    source_plan = col(plan_name)
    planned = join_skewed_lookup(
        documents.withColumn(key_name, source_key),
        lookup,
        key_name,
        f"{plan_name}.documents",
    )

    def build_output_columns(doc_size: Column) -> dict[str, Column]:
        extra_repeat = _is_sampled(
            source_plan["cutoffs"], doc_size, compute_sample_hash(doc_size)
        ).cast("long")
        repeats = when(doc_size > 0, source_plan["epochs"] + extra_repeat).otherwise(0)
        source_columns = {name: source_plan[name] for name in ("source_size", "target")}
        return {
            "size": doc_size,
            **source_columns,
            "taken": doc_size * repeats,
            "repeats": repeats,
        }

    return with_derived_columns(planned, size, build_output_columns).drop(
        key_name, plan_name
    )


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per repeat, with a 1-based ``epoch`` column."""
    return planned.withColumn(
        "epoch", explode(when(col("repeats") > 0, sequence(lit(1), "repeats")))
    )
