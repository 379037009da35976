"""Line-level deduplication: remove boilerplate lines that occur on many distinct sites."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    split,
    when,
    xxhash64,
    zip_with,
)

from ratesmith.llm.rows import join_skewed_lookup, document_key, join_annotations
from ratesmith.llm.spans import bind_once
from ratesmith.sources.storage import ScratchFolder, materialize

_PADDING = " \t\v\f\r"
_STANDARD_ERRORS = 6


def _extract_line_occurrences(
    documents: DataFrame, doc_key: Column, text: str, site: str
) -> DataFrame:
    """Return one row per non-blank line with its document key, site hash, position and line hash."""
    # Compute the keys before exploding. In the same select, the full text would be rehashed for every line.
    keyed = documents.select(
        doc_key, xxhash64(site).alias("site"), col(text).alias("text")
    )
    lines = keyed.select(
        "document", "site", posexplode(split("text", "\n")).alias("place", "content")
    )
    content = btrim("content", lit(_PADDING))
    return lines.filter(content != "").select(
        "document", "site", "place", xxhash64(content).alias("line")
    )


def _select_one_site_per_text(occurrences: DataFrame) -> DataFrame:
    """Attribute identical texts to a single site, chosen by hash to avoid bias towards any site."""
    selected_site = min_by("site", xxhash64("site", "document.digest")).alias("site")
    return (
        occurrences.groupBy("line", "document.digest")
        .agg(selected_site, count("*").alias("rows"))
        .drop("digest")
    )


def _find_boilerplate_lines(
    line_sites: DataFrame, min_sites: int, sketch_bits: int, scratch: ScratchFolder
) -> DataFrame:
    """Find lines on at least ``min_sites`` sites using HyperLogLog, with an exact count for borderline estimates."""
    margin = 0.5 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    estimates = line_sites.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites"),
        F.sum("rows").alias("occurrences"),
    )
    candidates = scratch.store(estimates.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin
    borderline = join_skewed_lookup(
        line_sites.select("line", "site"),
        candidates.filter(~is_above_margin),
        "line",
        "occurrences",
    )
    grouped = borderline.filter(isnotnull("sites")).groupBy("line", "occurrences")
    exact_counts = grouped.agg(count_distinct("site").alias("sites"))
    return scratch.store(
        candidates.filter(is_above_margin).unionByName(
            exact_counts.filter(col("sites") >= min_sites)
        )
    )


def _remove_lines(text: str, positions: Column) -> Column:
    """Remove the lines at ``positions``, which must be sorted in ascending order."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(positions, -1)
        ends = array_append(positions, size(lines))
        return flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice(lines, start + 2, end - start - 1),
            )
        )

    return array_join(bind_once(split(text, "\n"), get_remaining_lines), "\n")


def remove_cross_site_lines(
    documents: DataFrame,
    min_sites: int = 5,
    *,
    copies_count_once: bool = False,
    sketch_bits: int = 12,
    key: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` sites from ``text``, and add ``n_removed_lines``.

    Distinct sites are estimated per line hash using a HyperLogLog sketch with ``2 ** sketch_bits`` registers. Lines
    whose estimate is within six standard errors of the threshold are recounted exactly. Lines repeated only within
    one site are always kept. Texts are split on line feeds, and lines are trimmed before comparison.

    With ``copies_count_once``, identical texts count towards only one of their sites. An article syndicated in full
    across many sites then keeps its content, so downstream deduplication can retain one copy.

    Blank lines, null texts and empty texts are preserved. A text containing only boilerplate becomes empty,
    regardless of length. Null sites count as a single site. Duplicate rows and rows with a null id are processed
    normally. Empty input returns an empty DataFrame.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    doc_key = document_key(key, text)
    with ScratchFolder(documents.sparkSession) as scratch:
        occurrences = scratch.store(
            _extract_line_occurrences(documents, doc_key, text, site)
        )
        if copies_count_once:
            line_sites = scratch.store(_select_one_site_per_text(occurrences))
        else:
            line_sites = occurrences.withColumn("rows", lit(1))
        boilerplate = _find_boilerplate_lines(
            line_sites, min_sites, sketch_bits, scratch
        )
        matches = join_skewed_lookup(
            occurrences, boilerplate, "line", "occurrences"
        ).filter(isnotnull("sites"))
        removals = materialize(
            matches.groupBy("document").agg(
                sort_array(collect_set("place")).alias("places")
            )
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        positions = removal["places"]
        return {
            text: when(isnull(positions), col(text)).otherwise(
                _remove_lines(text, positions)
            ),
            "n_removed_lines": coalesce(array_size(positions), lit(0)).cast("long"),
        }

    return join_annotations(documents, doc_key, removals, build_output_columns)
