"""Connected components by alternating large-star and small-star (Kiveris et al., 2014), in logarithmic rounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from ratesmith.functions.columns import stack_rows
from ratesmith.llm.rows import join_skewed_lookup
from ratesmith.sources.storage import ScratchFolder


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack_rows(
            [{"node": "node", "other": "other"}, {"node": "other", "other": "node"}]
        )
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return ordered_edges.filter(col("node") != col("other")).distinct()


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("lowest"), count("*").alias("degree")
    )


def find_connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of the ``(node, other)`` edges.

    The root is the smallest node in its component.
    """
    edges = scratch.store(_canonicalise_edges(edges))
    while True:
        neighbour_stats = scratch.store(_aggregate_neighbours(_symmetrise_edges(edges)))
        if neighbour_stats.filter(
            (col("lowest") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "root")

        large_star_df = join_skewed_lookup(
            edges.toDF("other", "node"), neighbour_stats, "node", "degree"
        )
        edges = scratch.store(
            _canonicalise_edges(
                large_star_df.select(col("lowest").alias("node"), "other")
            )
        )

        small_star_df = join_skewed_lookup(
            edges, scratch.store(_aggregate_neighbours(edges)), "node", "degree"
        )
        relinked_edges = small_star_df.select(
            stack_rows({"node": end, "other": "lowest"} for end in ("node", "other"))
        )
        edges = scratch.store(_canonicalise_edges(relinked_edges))
