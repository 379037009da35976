"""Column definitions and a reader for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from ratesmith.schema import require_columns
from ratesmith.sources.tables import table_path

CORPUS_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet, validate that its declared columns exist, and select only those."""
    df = spark.read.parquet(table_path(spark, data_dir, table_name))
    require_columns(df, *CORPUS_COLUMNS[table_name], table=table_name)
    return df.select(*CORPUS_COLUMNS[table_name])
