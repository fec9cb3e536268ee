"""Command-line interface: run as ``python -m ratingloom COMMAND`` or through ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from ratingloom.domain import SEED, TRAIN_RATIO
from ratingloom.errors import JobError
from ratingloom.models.boosting import TrainingBudget
from ratingloom.models.language_model import onnx_encoder
from ratingloom.operators import checks
from ratingloom.operators.tfidf import TfidfSettings
from ratingloom.plans import evaluation
from ratingloom.plans.book_data import BookData
from ratingloom.plans.training import TrainingSettings
from ratingloom.plans.workflow import STAGES, Workflow
from ratingloom.queries.registry import named_queries
from ratingloom.runtime import build_session, materialize


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a ``JobError``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratingloom").setLevel(logging.INFO)
    try:
        args.action(
            SparkSession.getActiveSession() or build_session(master=args.master), args
        )
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratingloom", description="Rating analytics and prediction on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of the environment"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", help="prepare, train, predict and validate, skipping finished stages"
    )
    run.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, as Parquet or header CSV",
    )
    run.add_argument(
        "--workdir",
        required=True,
        help="folder for the feature table, model, submission and report",
    )
    run.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    run.add_argument(
        "--force",
        action="store_true",
        help="run finished stages again, though nothing has changed",
    )
    run.add_argument(
        "--keep-test-columns",
        action="store_true",
        help="keep extra test columns in the submission",
    )
    run.add_argument(
        "--seed", type=int, default=SEED, help="of the tuning sample and every fit"
    )
    run.add_argument(
        "--ratio",
        type=_parse_ratio,
        default=TRAIN_RATIO,
        help="share of the reads to train on",
    )
    run.add_argument(
        "--leak-free", action="store_true", help="train on point-in-time features"
    )
    run.add_argument(
        "--language-model",
        nargs=2,
        metavar=("ONNX", "TOKENIZER"),
        help="embed texts with this model",
    )
    run.add_argument(
        "--embedding-width",
        type=int,
        default=768,
        help="values per token of the language model",
    )
    _add_dataclass_options(run, "TF-IDF vocabulary", TfidfSettings())
    _add_dataclass_options(run, "training budget", TrainingBudget.default())
    run.set_defaults(action=_run)

    validate = commands.add_parser(
        "validate", help="check a submission against the test file"
    )
    validate.add_argument("--submission", required=True)
    validate.add_argument("--test", required=True)
    validate.set_defaults(action=_validate)

    evaluate = commands.add_parser(
        "evaluate", help="score a submission against the true ratings"
    )
    evaluate.add_argument("--submission", required=True)
    evaluate.add_argument("--solution", required=True)
    evaluate.set_defaults(action=_evaluate)

    query = commands.add_parser("query", help="run a named query")
    query.add_argument("name", choices=list(named_queries()), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--workdir", help="folder in which to keep what the query stores"
    )
    query.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of showing its first rows",
    )
    _add_dataclass_options(query, "training budget", TrainingBudget.default())
    query.set_defaults(action=_query)

    commands.add_parser("list", help="list the named queries")
    return parser


def _parse_ratio(text: str) -> float:
    return TrainingSettings(ratio=float(text)).ratio


def _add_dataclass_options(
    parser: argparse.ArgumentParser, title: str, defaults
) -> None:
    """Add a command-line option for each field of the dataclass instance ``defaults``."""
    group = parser.add_argument_group(title)
    for field in fields(defaults):
        flag = f"--{field.name.replace('_', '-')}"
        default = getattr(defaults, field.name)
        group.add_argument(
            flag, type=type(field.default), default=default, help="%(default)s"
        )


def _dataclass_from_args(dataclass_type: type, args: argparse.Namespace):
    return dataclass_type(
        **{field.name: getattr(args, field.name) for field in fields(dataclass_type)}
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    workflow = Workflow(
        BookData(spark, args.data),
        args.workdir,
        _dataclass_from_args(TrainingBudget, args),
        (
            onnx_encoder(spark, *args.language_model, args.embedding_width)
            if args.language_model
            else None
        ),
        _dataclass_from_args(TfidfSettings, args),
        TrainingSettings(args.seed, args.ratio, leak_free=args.leak_free),
        args.keep_test_columns,
    )
    for result in workflow.run(args.stage or STAGES, args.force):
        print(json.dumps(result._asdict()))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    report_df = materialize(evaluation.validate(spark, args.submission, args.test))
    report_df.show(truncate=False)
    checks.enforce_rules(report_df)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    print(json.dumps(evaluation.evaluate_one(spark, args.submission, args.solution)))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = named_queries()[args.name]
    all_options = {
        "workdir": args.workdir,
        "budget": _dataclass_from_args(TrainingBudget, args),
    }
    options = {
        name: value
        for name, value in all_options.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(spark, args.data, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(50, truncate=40)
