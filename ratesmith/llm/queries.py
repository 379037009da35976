"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from ratesmith.llm import mixing, pii, warc
from ratesmith.llm.decontamination import flag_contamination
from ratesmith.llm.html_text import extract_main_text
from ratesmith.llm.jaccard_join import jaccard_components
from ratesmith.llm.language_id import fit_language_profiles
from ratesmith.llm.line_dedup import remove_cross_site_lines
from ratesmith.llm.neighbours import build_forest_index
from ratesmith.llm.tables import read_corpus_table
from ratesmith.llm.toxicity import fit_toxicity_model
from ratesmith.sources.storage import ScratchFolder, materialize
from ratesmith.sources.tables import repartition_small_scan

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix, capped at three epochs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mix_plan = mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE),
        size=col("size"),
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count (Jaccard >= 0.85 on four-word shingles)."""
    return jaccard_components(
        repartition_small_scan(read_corpus_table(spark, data_dir, "documents")), 4, 0.85
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all spans including sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        sha2(format_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_cross_site_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = repartition_small_scan(read_corpus_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_forest_index(embeddings).search(
        embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% of the documents and holding out the rest for testing."""
    documents = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    held_out = _in_fold(2, 4)
    predictions = fit_language_profiles(documents.filter(~held_out)).transform(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's toxicity score and toxic spans, training on 80% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = model.transform(repartition_small_scan(documents))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_spans"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text, with the matched items and their positions."""
    documents = repartition_small_scan(read_corpus_table(spark, data_dir, "documents"))
    flagged = flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "leaks")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``output_dir`` or a scratch folder, read them back, and return each record's metadata."""
    folder = output_dir or ScratchFolder(spark).path
    index = warc.write_archives(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages")), folder
    )
    records = warc.read_records(index, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
