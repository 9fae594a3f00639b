"""Command-line interface: `python -m graphtables <job> <input dir> <output dir> [options]`."""

import argparse
import inspect
from collections.abc import Sequence

from graphtables.jobs import JOBS, run_job
from graphtables.session import build_session

# argparse settings for each job option. A job exposes only the options in its signature.
OPTIONS = {
    "default_value": {"type": int, "help": "value of vertices that only edges name"},
    "source": {"type": int, "help": "vertex to start from; by default the lowest id"},
    "reset_prob": {"type": float, "help": "PageRank reset probability"},
    "reset_probs": {"type": float, "nargs": "+", "help": "reset probabilities to try"},
    "max_iter": {"type": int, "help": "number of PageRank iterations"},
    "max_iters": {"type": int, "nargs": "+", "help": "numbers of iterations to try"},
    "top": {"type": int, "help": "length of each ranking"},
    "min_age": {"type": int, "help": "youngest age to keep"},
    "max_age": {"type": int, "help": "oldest age to keep"},
    "shards": {"type": int, "help": "number of shards"},
    "save_every": {"type": int, "help": "iterations between saves"},
    "stop_after": {"type": int, "help": "stop once this iteration is saved"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="graphtables", description="Run a graph job on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="job", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="folder to read")
        subparser.add_argument("output_dir", help="folder to publish snapshots in")
        for option in inspect.signature(job).parameters:
            if option in OPTIONS:
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its output path."""
    arguments = vars(build_parser().parse_args(argv))
    output = run_job(
        spark=build_session(f"graphtables {arguments['name']}"), **arguments
    )
    print(
        f"published {output.path}" if output else "stopped early; run again to carry on"
    )
