"""CLI entry point: `python -m rowmill PLAN DATA_DIR` runs a query or job from `rowmill.plans`.

A plan's integer parameters become positional arguments after the data directory, and its string
parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rowmill.plans import (
    conversions,
    definitions,
    generation,
    jobs,
    live,
    reports,
    streams,
    ticks,
    views,
)

SESSION_SETTINGS = {
    # Recording the Python call site of every expression would double the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # These two let micro-batches, restarts and iterations reuse each other's generated code.
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.ui.enabled": False,
}

Plans = dict[str, Callable[..., DataFrame]]


def discover_plans(*modules: ModuleType) -> Plans:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: plan
        for module in modules
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }


PLANS = discover_plans(
    jobs, live, streams, generation, definitions, conversions, reports, ticks, views
)

_HELP = {
    "seconds": "how long the steps or the stream keep running (default %(default)s)",
    "run_seconds": "how long each of the two runs lasts (default %(default)s)",
    "pause_seconds": "how long the pause lasts (default %(default)s)",
    "row_count": "the rows of a bounded step that has no limit (default %(default)s)",
    "step_id": "the step whose view is opened",
    "step_name": "the step name that the view's name is made from",
    "sql": "the statement to answer",
    "table_dir": "the folder of a job's stored rows",
    "work_dir": "where tables and progress are kept; give the same folder again to resume",
}


def _add_arguments(
    subparser: argparse.ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    subparser.add_argument("data_dir", help="the folder with the input tables")
    for name, parameter in list(
        inspect.signature(plan, eval_str=True).parameters.items()
    )[2:]:
        arg_options = {"default": parameter.default, "help": _HELP.get(name)}
        if parameter.annotation is int:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                name, type=int, nargs=None if is_required else "?", **arg_options
            )
        elif parameter.annotation in (str, str | None):
            subparser.add_argument(f"--{name.replace('_', '-')}", **arg_options)
    subparser.add_argument(
        "--output", help="store the result in this new folder, not on screen"
    )


def _parser(plans: Plans) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowmill", description="Run a query or a job."
    )
    subparsers = parser.add_subparsers(dest="plan", metavar="PLAN", required=True)
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), plan
        )
    return parser


def create_spark_session(plan_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"rowmill {plan_name}")
    spark = builder.config(map=SESSION_SETTINGS).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    # In local mode, the default 200 shuffle partitions would only add files and state stores.
    if sc.master.startswith("local") and not sc.getConf().contains(partitions_key):
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark


def main(argv: Sequence[str] | None = None, plans: Plans = PLANS) -> None:
    args = vars(_parser(plans).parse_args(argv))
    name = args.pop("plan")
    output_dir = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rowmill").setLevel(logging.INFO)
    result_df = plans[name](
        SparkSession.getActiveSession() or create_spark_session(name), **args
    )
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)
