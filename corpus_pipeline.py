"""Build a training mix from raw documents: language filtering, deduplication, decontamination and source weighting.

Run ``python corpus_pipeline.py --input FOLDER --output FOLDER``, or pass the same arguments to ``spark-submit``.
"""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ratesmith.functions.columns import quoted
from ratesmith.llm.cli import main
from ratesmith.llm.decontamination import flag_contamination
from ratesmith.llm.jaccard_join import drop_near_duplicates
from ratesmith.llm.language_id import fit_language_profiles
from ratesmith.llm.line_dedup import remove_cross_site_lines
from ratesmith.llm.mixing import assign_cyclic_weights, plan_mix, repeat_documents
from ratesmith.llm.queries import SOURCE_WEIGHT_CYCLE
from ratesmith.llm.rows import filter_by_annotation
from ratesmith.llm.tables import read_corpus_table
from ratesmith.sources.storage import ScratchFolder, own_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Spark's default batch sizes suit narrow rows. With documents, a batch reaches tens of megabytes, and each task holds
# several copies: on the heap, in native buffers and in its Python worker.
TEXT_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def _apply_text_batch_settings(spark: SparkSession) -> list[str]:
    """Apply the ``TEXT_BATCH_SETTINGS`` that are not already set on the session, and return their keys."""
    unset_keys = [
        key for key in TEXT_BATCH_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, TEXT_BATCH_SETTINGS[key])
    return unset_keys


def _with_text_batch_settings(stage: Stage) -> Stage:
    """Decorate a stage to apply the batch settings. They stay set after a standalone call, as its result is lazy."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _apply_text_batch_settings(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_text_batch_settings
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or score below chance for every language in the corpus.

    If no document has a language label, there are no profiles to score against and all documents are kept.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs
    return filter_by_annotation(
        docs, "text", profiles.transform, col("score") >= profiles.chance_score
    )


@_with_text_batch_settings
def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that this leaves blank.

    An article syndicated in full across sources is not boilerplate: the next stage deduplicates it.
    """
    nested_df = docs.select(
        "doc_id", "source", "text", struct("*").dropFields("text").alias("row")
    )
    cleaned_df = remove_cross_site_lines(nested_df, copies_count_once=True)
    valid_df = cleaned_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    ).select("row.*", "text")
    return valid_df.withColumn("n_chars", length("text").cast("long")).select(
        *map(quoted, docs.columns)
    )


@_with_text_batch_settings
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard similarity of 0.8 on five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


@_with_text_batch_settings
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in ``sf_dir``."""
    annotate = partial(
        flag_contamination,
        benchmark=read_corpus_table(spark, sf_dir, "benchmark"),
        key="row.doc_id",
    )
    return filter_by_annotation(docs, "text", annotate, ~col("contaminated"))


@_with_text_batch_settings
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. ``epoch`` numbers a document's repeats."""
    nested_df = docs.select("doc_id", "source", "text", struct("*").alias("row"))
    mixed_df = repeat_documents(
        plan_mix(nested_df, assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    )
    return mixed_df.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is materialised, then the previous one is deleted."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = None
    applied_keys = _apply_text_batch_settings(spark)
    try:
        for _, stage in STAGES:
            previous_scratch, scratch = scratch, ScratchFolder(spark)
            with own_scratch():
                docs = scratch.store(stage(spark, docs, sf_dir))
            if previous_scratch:
                previous_scratch.discard()
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return docs


if __name__ == "__main__":
    main({"training_mix": run})
