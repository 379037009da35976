"""Command-line interface: ``python -m ratesmith <job> ...``, or ``spark-submit`` on ``ratesmith/__main__.py``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ratesmith.functions.caps import (
    MODELLING_CAP,
    STANDARD_CAPS,
    parse_cap,
    pure_premium_column,
)
from ratesmith.models.boosting.ensemble import open_trees
from ratesmith.models.boosting.settings import BoostingSettings
from ratesmith.models.tweedie_glm import fit_tweedie_glm
from ratesmith.operators.one_way import one_way, with_error_bands
from ratesmith.plans import regression_studies
from ratesmith.plans.inputs import read_labelled, read_mart
from ratesmith.plans.loading import delivery_to_mart
from ratesmith.plans.modelling import (
    ModellingSettings,
    review_models,
    train_and_compare,
)
from ratesmith.plans.preparation import STUDY_SPLIT, export_existing_holdout, prepare
from ratesmith.plans.reports import read_report
from ratesmith.plans.selection import select_and_refit
from ratesmith.plans.study import STAGES, run_study
from ratesmith.schema import RATING_FACTORS, SET_NAME, TARGET, Factors
from ratesmith.session import build_session
from ratesmith.sources.delivery import read_lines
from ratesmith.sources.sets import read_sets
from ratesmith.sources.tables import has_table, read_table
from ratesmith.streaming import claims, experience, quotes
from ratesmith.streaming.job import StreamJob, read_stream

_SPLIT_OPTIONS = ("test_share", "tolerance", "max_draws", "seed")
_MODEL_OPTIONS = (
    "glm_power",
    "trials",
    "folds",
    "max_rounds",
    "patience",
    "seed",
    "numeric_bins",
    "rounds",
)

# Source table for each streaming job.
_FEEDS = {
    "capped-claims": "late_claims",
    "claim-totals": "claims",
    "late-claims": "late_claims",
    "pure-premium": "claims",
    "monthly-frequency": "policy_periods",
    "glm-prices": "quotes",
    "tree-prices": "quotes",
}


def _override_settings(defaults, options: Sequence[str], args: argparse.Namespace):
    return replace(defaults, **{option: getattr(args, option) for option in options})


def _factors(args: argparse.Namespace) -> Factors:
    return Factors(args.text_factors, args.numeric_factors)


def _parse_tree_settings(text: str) -> BoostingSettings:
    return BoostingSettings(**json.loads(text))


def _build_model_settings(args: argparse.Namespace) -> ModellingSettings:
    return _override_settings(
        ModellingSettings(args.cap, _factors(args), trees=args.trees),
        _MODEL_OPTIONS,
        args,
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw policy and claim text files into typed tables and a mart, quarantining invalid lines."""
    mart = delivery_to_mart(
        read_lines(spark, args.policies), read_lines(spark, args.claims), args.output
    )
    return mart.agg(count("*").alias("mart_rows"))


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build and profile the policy mart, and save it as frequency-matched train and test sets."""
    prepare(
        spark,
        args.input,
        args.output,
        _override_settings(STUDY_SPLIT, _SPLIT_OPTIONS, args),
        args.caps,
        _factors(args),
    )
    return read_report(spark, args.output, "split")


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save a portfolio and its existing holdout as train and test sets."""
    export_existing_holdout(spark, args.input, args.output, args.caps, _factors(args))
    return read_sets(spark, args.output).groupBy(SET_NAME).count()


def _load_mart(
    spark: SparkSession, path: str, args: argparse.Namespace, holdout: bool = False
) -> DataFrame:
    """Read a saved mart, or build one from a folder of policies and claims."""
    holdout = holdout and has_table(spark, path, "holdout_policies")
    if holdout or has_table(spark, path, "policies"):
        caps = sorted({*args.caps, getattr(args, "cap", None)} - {None})
        return read_mart(spark, path, caps, holdout, _factors(args))
    return spark.read.parquet(path)


def _load_train_and_holdout(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _load_mart(spark, args.train, args), _load_mart(
        spark, args.holdout, args, holdout=True
    )


def _run_model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit three models and compare them. Each input path is a saved mart, or a folder of policies and claims."""
    return train_and_compare(
        *_load_train_and_holdout(spark, args), args.output, _build_model_settings(args)
    ).comparison


def _run_review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Regenerate the scores and reports from the models saved in the output folder, without refitting."""
    return review_models(
        *_load_train_and_holdout(spark, args),
        args.output,
        ModellingSettings(args.cap, _factors(args)),
    ).comparison


def _run_select_trees(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate candidate boosting settings, then refit, save and evaluate the best model."""
    datasets = (
        mart.withColumn(TARGET, col(pure_premium_column(args.cap)))
        for mart in _load_train_and_holdout(spark, args)
    )
    return select_and_refit(
        *datasets,
        args.candidates,
        args.output,
        args.max_rounds,
        _factors(args),
        args.numeric_bins,
    )


def _run_select_cap(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find the large-loss cap whose Tweedie regression best predicts the uncapped losses."""
    return regression_studies.choose_cap(
        _load_mart(spark, args.train, args), args.output, _factors(args)
    )


def _run_select_power(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Estimate the Tweedie variance power by profile likelihood."""
    return regression_studies.estimate_power(
        _load_mart(spark, args.train, args), args.output, _factors(args), args.cap
    )


def _run_two_part(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit claim frequency and severity separately, and price the holdout with their product."""
    prices = regression_studies.price_in_two_parts(
        *_load_train_and_holdout(spark, args), args.output, _factors(args), args.cap
    )
    return prices.agg(
        count("*").alias("policies"), count("pred_pure_premium").alias("priced")
    )


def _run_refine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refine the Tweedie regression with splines, merged levels, interactions and a penalty, and evaluate the gain."""
    regression_studies.refine_and_compare(
        *_load_train_and_holdout(spark, args), args.output, _factors(args), args.cap
    )
    return read_report(spark, args.output, "refined_holdout_losses")


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run preparation, modelling or both. A restart reuses any fully written datasets."""
    split_settings = _override_settings(STUDY_SPLIT, _SPLIT_OPTIONS, args)
    run_study(
        spark,
        args.input,
        args.output,
        args.stage,
        split_settings,
        _build_model_settings(args),
        args.caps,
    )
    return read_report(
        spark, args.output, "split" if args.stage == "prepare" else "model_comparison"
    )


def _run_one_way(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show frequency, severity or pure premium by the levels of one factor."""
    one_way_df = one_way(
        _load_mart(spark, args.input, args), args.factor, args.metric, args.cap
    )
    output_columns = (
        "label",
        "exposure",
        "metric",
        "std_error",
        "band",
        "band_low",
        "band_high",
        "portfolio_metric",
    )
    return (
        with_error_bands(one_way_df, args.bands)
        .orderBy("level_rank", "band")
        .select(*output_columns)
    )


def _build_stream_job(
    spark: SparkSession, job_name: str, input_dir: str, output_dir: str
) -> StreamJob:
    stream_df = read_stream(spark, input_dir, _FEEDS[job_name])
    match job_name:
        case "capped-claims":
            return claims.capped_claims_job(stream_df, output_dir)
        case "claim-totals":
            return claims.claim_totals_job(stream_df, output_dir)
        case "late-claims":
            return claims.late_claims_job(
                read_mart(spark, input_dir), stream_df, output_dir
            )
        case "pure-premium":
            return experience.pure_premium_job(
                read_table(spark, input_dir, "policies"), stream_df, output_dir
            )
        case "monthly-frequency":
            return experience.monthly_frequency_job(stream_df, output_dir)
        case "glm-prices":
            policies = read_labelled(spark, input_dir)
            return quotes.regression_pricing_job(
                stream_df, lambda: fit_tweedie_glm(policies).model, output_dir
            )
    return quotes.pricing_job(
        stream_df, open_trees(read_table(spark, input_dir, "tariff_trees")), output_dir
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Update a stored table from its streaming source, once or on a trigger interval."""
    job = _build_stream_job(spark, args.name, args.input, args.output)
    job.start(
        **({"processingTime": args.every} if args.every else {"availableNow": True})
    ).awaitTermination()
    return job.result().agg(count("*").alias("stored_rows"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratesmith", description="Insurance pricing jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    def add_mart_job(
        name: str, handler, *path_options: str, **defaults
    ) -> argparse.ArgumentParser:
        subparser = add_job(name, handler, *path_options)
        subparser.add_argument(
            "--text-factors", nargs="*", default=RATING_FACTORS.text, metavar="COLUMN"
        )
        subparser.add_argument(
            "--numeric-factors",
            nargs="*",
            default=RATING_FACTORS.numeric,
            metavar="COLUMN",
        )
        subparser.add_argument(
            "--caps",
            nargs="*",
            type=parse_cap,
            default=STANDARD_CAPS,
            help="the caps of a new mart",
        )
        for option, value in defaults.items():
            arg_type = parse_cap if option == "cap" else type(value)
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                type=arg_type,
                default=value,
                help=f"default {value}",
            )
        return subparser

    split_defaults = {option: getattr(STUDY_SPLIT, option) for option in _SPLIT_OPTIONS}
    model_defaults = {
        option: getattr(ModellingSettings(), option)
        for option in ("cap", *_MODEL_OPTIONS)
    }
    model_paths = ("train", "holdout", "output")

    add_job("load", _run_load, "policies", "claims", "output")
    add_mart_job("prepare", _run_prepare, "input", "output", **split_defaults)
    add_mart_job("export", _run_export, "input", "output")
    study_parser = add_mart_job(
        "study", _run_study, "input", "output", **split_defaults | model_defaults
    )
    study_parser.add_argument("--stage", choices=STAGES, default="both")
    for subparser in (
        study_parser,
        add_mart_job("model", _run_model, *model_paths, **model_defaults),
    ):
        subparser.add_argument(
            "--trees",
            type=_parse_tree_settings,
            metavar="JSON",
            help="boosting settings; default tuned",
        )
    add_mart_job("review", _run_review, *model_paths, cap=MODELLING_CAP)
    search_defaults = {
        option: model_defaults[option]
        for option in ("cap", "max_rounds", "numeric_bins")
    }
    select_trees_parser = add_mart_job(
        "select-trees", _run_select_trees, *model_paths, **search_defaults
    )
    select_trees_parser.add_argument(
        "--candidates",
        nargs="+",
        required=True,
        type=_parse_tree_settings,
        metavar="JSON",
    )
    add_mart_job("select-cap", _run_select_cap, "train", "output")
    add_mart_job(
        "select-power", _run_select_power, "train", "output", cap=MODELLING_CAP
    )
    add_mart_job("two-part", _run_two_part, *model_paths, cap=MODELLING_CAP)
    add_mart_job("refine", _run_refine, *model_paths, cap=MODELLING_CAP)
    one_way_parser = add_mart_job("one-way", _run_one_way, "input")
    one_way_parser.add_argument("factor")
    one_way_parser.add_argument(
        "--metric", default="frequency", help="frequency, severity or 'pure premium'"
    )
    one_way_parser.add_argument(
        "--cap", type=parse_cap, help="such as 100K or 1m; default uncapped"
    )
    one_way_parser.add_argument(
        "--bands", type=int, default=1, help="how many standard errors to show"
    )
    stream_parser = add_job("stream", _run_stream, "input", "output")
    stream_parser.add_argument("name", choices=_FEEDS)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratesmith").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    args.run(spark, args).show(1000, truncate=False)
