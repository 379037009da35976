"""Streaming jobs that price quotes with a fitted model."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ratesmith.models.boosting.ensemble import TreeEnsemble, TreeRanges
from ratesmith.models.linear import LinearModel
from ratesmith.sources.storage import join_path
from ratesmith.streaming.job import StreamJob, append_job, deduplicate_stream


def pricing_job(
    quotes: DataFrame,
    model: LinearModel | TreeEnsemble | TreeRanges,
    folder: str,
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that appends one ``prediction`` per quote.

    Quotes are scored before deduplication so that only three narrow columns are shuffled, unless the model needs
    multiple passes over a batch.
    """

    def score_quotes(df: DataFrame) -> DataFrame:
        return model.transform(df).select("quote_id", "quoted_at", "prediction")

    if isinstance(model, TreeRanges):
        return append_job(
            deduplicate_stream(quotes, "quote_id", "quoted_at", horizon),
            folder,
            score_quotes,
        )
    return append_job(
        deduplicate_stream(score_quotes(quotes), "quote_id", "quoted_at", horizon),
        folder,
    )


def regression_pricing_job(
    quotes: DataFrame,
    fit_model: Callable[[], LinearModel],
    folder: str,
    horizon: str | None = None,
) -> StreamJob:
    """Build a ``pricing_job`` whose model is fitted and saved on the first run, so prices are stable across restarts."""
    spark = quotes.sparkSession
    model_folder = join_path(folder, "model")
    try:
        model = LinearModel.load(spark, model_folder)
    except FileNotFoundError:
        model = fit_model()
        model.save(spark, model_folder)
    return pricing_job(quotes, model, folder, horizon)
