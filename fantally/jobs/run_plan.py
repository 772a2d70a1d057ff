"""Run a plan on a directory of Parquet tables and show the first rows of the result."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from fantally.jobs.console import non_negative, positive
from fantally.plans import estimates, feed, learning, mentions, streams, text
from fantally.sources.outputs import publish

PLANS = {
    name: plan
    for module in (text, mentions, feed, streams, estimates, learning)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
_OPTIONS = ("output_dir", "batch", "portions", "files_per_batch")


def add_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "plan", choices=PLANS, metavar="plan", help="one of those below"
    )
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--output-dir", help="publish the result and the plan's own tables here"
    )
    parser.add_argument(
        "--show", type=non_negative, default=20, help="rows to print (%(default)s)"
    )
    parser.add_argument(
        "--batch", type=non_negative, help="the number of a load to merge"
    )
    parser.add_argument(
        "--portions", type=positive, help="the micro-batches of a replay"
    )
    parser.add_argument(
        "--files-per-batch", type=positive, help="the limit of a feed replay"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in PLANS.items()
    )


def run(spark: SparkSession, arguments: Namespace) -> None:
    plan = PLANS[arguments.plan]
    plan_params = inspect.signature(plan).parameters
    options = {
        name: vars(arguments)[name]
        for name in _OPTIONS
        if vars(arguments)[name] is not None
    }
    for name in options.keys() - plan_params - {"output_dir"}:
        raise SystemExit(f"{arguments.plan} takes no --{name.replace('_', '-')}")
    result = plan(
        spark,
        arguments.data_dir,
        **{n: options[n] for n in options.keys() & plan_params},
    )
    if arguments.output_dir:
        result = publish(result, f"{arguments.output_dir}/results/{arguments.plan}")
    result.show(arguments.show, truncate=60)
