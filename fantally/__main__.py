"""``python -m fantally COMMAND``, or ``spark-submit fantally/__main__.py COMMAND``."""

import argparse
from collections.abc import Sequence

from fantally.jobs import (
    generate_feed,
    import_tables,
    ingest_feed,
    live_ranking,
    run_plan,
    watch,
    word_count,
)
from fantally.session import get_or_create_session

COMMANDS = {
    "word-count": word_count,
    "live-ranking": live_ranking,
    "generate-feed": generate_feed,
    "ingest-feed": ingest_feed,
    "watch": watch,
    "import-tables": import_tables,
    "run": run_plan,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid arguments exit with a usage message before Spark starts."""
    parser = argparse.ArgumentParser(prog="fantally")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in COMMANDS.items():
        job.add_arguments(
            subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        )
    arguments = parser.parse_args(argv)
    COMMANDS[arguments.command].run(get_or_create_session(arguments.command), arguments)


if __name__ == "__main__":
    main()
