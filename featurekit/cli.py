"""Clean credit tables, build features from them, and score applicants for default risk."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from featurekit.models.boosting import Boosting
from featurekit.models.validation import settings_grid
from featurekit.plans import (
    arrears,
    audits,
    behaviour,
    cleaning,
    deliveries,
    encoding,
    features,
    history,
    peers,
    profiles,
    ratios,
    scorecards,
    scoring,
    screening,
    steps,
    studies,
    tables,
)
from featurekit.plans.card_rollup import CardRollupStore
from featurekit.plans.pipeline import STAGE_OUTPUTS, run_pipeline
from featurekit.sources.csv import write_csv
from featurekit.sources.parquet import write_parquet
from featurekit.streaming import applications, intake, rollups
from featurekit.streaming.runner import RunOptions, read_parquet_stream, await_queries

_JOB_MODULES = (
    profiles,
    audits,
    deliveries,
    cleaning,
    ratios,
    history,
    behaviour,
    arrears,
    peers,
    features,
    encoding,
    screening,
    scorecards,
    scoring,
    studies,
    steps,
)

# Maps each stream name to its input table.
_STREAM_INPUTS = {
    "intake": tables.RAW_APPLICATION_LINES,
    "card-profile": tables.CARDS,
    "payment-rollup": tables.PAYMENTS,
    "bureau-rollup": tables.BUREAU_MONTHS,
    "prepare": tables.TEST,
    "score": tables.TEST,
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` job functions, keyed by name."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                is_public
                and has_job_params
                and signature.return_annotation == "DataFrame"
            ):
                jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other Spark settings come from ``spark-submit``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("featurekit").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="featurekit", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    pipeline = add_command("pipeline", _run_pipeline)
    pipeline.add_argument("input_dir", help="folder with the eight raw CSV files")
    pipeline.add_argument("output_dir", help="folder for the output of every stage")
    pipeline.add_argument("--stop-after", choices=STAGE_OUTPUTS, default="score")
    pipeline.add_argument("--depths", type=int, nargs="+", default=scoring.TREE_DEPTHS)
    pipeline.add_argument("--bins", type=int, nargs="+", default=scoring.BIN_COUNTS)
    pipeline.add_argument("--trees", type=int, default=Boosting.trees)
    pipeline.add_argument(
        "--partitions", type=int, help="training tasks; default: by table size"
    )

    score = add_command("score", _score)
    score.add_argument(
        "model_dir", help="folder of a tuned model, such as a pipeline's 'model'"
    )
    score.add_argument(
        "data_dir", help="folder with the applications to score and their history"
    )
    score.add_argument("output_dir", help="folder for scores.csv and the quarantine")

    add_command("jobs", _list_jobs)

    job = add_command("job", _run_job)
    job.add_argument(
        "name",
        choices=discover_batch_jobs(),
        metavar="name",
        help="as listed by 'jobs'",
    )
    job.add_argument("data_dir", help="folder with the tables, as Parquet or CSV")
    job.add_argument(
        "--output-dir", help="keep result.parquet and all else the job writes here"
    )
    job.add_argument(
        "--csv", action="store_true", help="store the result as result.csv instead"
    )

    merge = add_command("merge-cards", _merge_cards)
    merge.add_argument("data_dir", help="folder whose card table holds the rows to add")
    merge.add_argument("rollup_dir", help="folder of the stored rollup")
    merge.add_argument(
        "--delivery", help="the delivery's id; leave out to start the rollup"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=_STREAM_INPUTS)
    stream.add_argument("inbox", help="folder in which Parquet files arrive")
    stream.add_argument(
        "state_dir", help="folder for the stream's checkpoint and output"
    )
    stream.add_argument(
        "--data-dir", help="the static tables, for the streams that use some"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="default: the shuffle partitions"
    )
    return parser


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("featurekit").getOrCreate()


def _run_pipeline(options: argparse.Namespace) -> None:
    """Run or resume all stages, from raw CSV files to the score file."""
    base_config = Boosting(trees=options.trees, partitions=options.partitions)
    grid = settings_grid(options.depths, options.bins, base_config)
    run_pipeline(
        _get_spark_session(),
        options.input_dir,
        options.output_dir,
        options.stop_after,
        grid,
    )


def _score(options: argparse.Namespace) -> None:
    """Score new applicants with a saved model, without refitting."""
    paths = options.model_dir, options.data_dir, options.output_dir
    scoring.score_with_saved_model(_get_spark_session(), *paths)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the batch jobs."""
    for name, job in discover_batch_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one batch job, and show its first rows or write its result."""
    job = discover_batch_jobs()[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result = job(
        _get_spark_session(),
        options.data_dir,
        *([options.output_dir] if accepts_output_dir else []),
    )
    if options.output_dir and options.csv:
        write_csv(result, f"{options.output_dir}/result.csv", overwrite=True)
    elif options.output_dir:
        write_parquet(result, f"{options.output_dir}/result.parquet", overwrite=True)
    else:
        result.show()


def _merge_cards(options: argparse.Namespace) -> None:
    """Initialise the stored card rollup, or merge a delivery of new monthly data into it."""
    spark = _get_spark_session()
    cards = tables.load_table(spark, options.data_dir, tables.CARDS)
    store = CardRollupStore(spark, options.rollup_dir)
    changed = (
        store.merge(cards, options.delivery) if options.delivery else store.start(cards)
    )
    print("Merged." if changed else "Merged before; nothing changed.")


def _run_stream(options: argparse.Namespace) -> None:
    """Run or resume a streaming job over the files in an input directory."""
    name = options.name
    state_dir = options.state_dir
    data_dir = options.data_dir
    if name in ("bureau-rollup", "prepare", "score") and not data_dir:
        raise SystemExit(f"The {name} stream needs --data-dir")
    spark = _get_spark_session()
    column_types = tables.COLUMN_TYPES[_STREAM_INPUTS[name]]
    if name == "score":
        # The model is fitted on all training columns, including those not in the declared schema.
        column_types = dict(
            tables.load_table(spark, data_dir, tables.TRAIN).drop(tables.TARGET).dtypes
        )
    stream_df = read_parquet_stream(
        spark, options.inbox, column_types, options.files_per_batch
    )
    run_options = RunOptions(options.interval, options.state_partitions)
    if name == "intake":
        queries = intake.start_ingestion(stream_df, state_dir, run_options)
    elif name == "card-profile":
        queries = rollups.start_card_profile(stream_df, state_dir, run_options)
    elif name == "payment-rollup":
        queries = rollups.start_payment_rollup(stream_df, state_dir, run_options)
    elif name == "bureau-rollup":
        bureau = tables.load_table(spark, data_dir, tables.BUREAU)
        queries = rollups.start_bureau_rollup(stream_df, bureau, state_dir, run_options)
    elif name == "prepare":
        applications.save_preparation_artifacts(spark, data_dir, state_dir)
        queries = applications.start_preparation(stream_df, state_dir, run_options)
    else:
        applications.save_scoring_artifacts(spark, data_dir, state_dir)
        queries = applications.start_scoring(stream_df, state_dir, run_options)
    await_queries(queries)
