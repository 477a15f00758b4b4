"""Command line: ``python -m tillbook`` lists the jobs, ``python -m tillbook JOB --data DIR`` runs one."""

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from tillbook.catalog import jobs
from tillbook.functions.text import ALIGNMENTS
from tillbook.session import build_session
from tillbook.sources.outputs import OutputFolder
from tillbook.streaming.runner import TriggerConfig

JOB_OPTIONS = (
    "quotes_ended",
    "digits",
    "placeholder",
    "width",
    "name_width",
    "alignment",
    "hexadecimal",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show the first rows of its result, or list the jobs if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not args.job:
        for name, job in jobs().items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    if not args.data:
        parser.error("--data is required to run a job")

    job = jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported_flags := [
        f"--{name.replace('_', '-')}" for name in options if name not in job_params
    ]:
        parser.error(f"{args.job} does not take {' or '.join(unsupported_flags)}")
    common_options = {
        "out_dir": args.out,
        "pace": TriggerConfig(args.files_per_batch, args.interval),
    }
    options |= {
        name: value for name, value in common_options.items() if name in job_params
    }
    spark = build_session(args.master, dict(args.conf))
    result = job(spark, args.data, **options)
    if args.out and "out_dir" not in options:
        with OutputFolder(spark, args.out).new_run() as run:
            result = run.write("result", result)
    result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run a ledger, rate or interest job on Spark."
    )
    add_flag = partial(parser.add_argument, action="store_true", default=None)
    parser.add_argument(
        "job",
        nargs="?",
        choices=sorted(jobs()),
        metavar="JOB",
        help="leave out to list the jobs",
    )
    parser.add_argument("--data", help="folder that holds the input tables")
    parser.add_argument(
        "--out",
        help="folder to publish to; a job without tables of its own publishes 'result'",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="streams: most files in a micro-batch",
    )
    parser.add_argument(
        "--interval",
        help="streams: keep running, with a batch this often, such as '30 seconds'",
    )
    add_flag("--quotes-ended", help="live pricing: settle the requests that still wait")
    parser.add_argument(
        "--digits", type=int, metavar="N", help="text exports: decimals of a figure"
    )
    parser.add_argument(
        "--placeholder",
        metavar="TEXT",
        help="text exports: what stands for a missing figure",
    )
    parser.add_argument(
        "--width",
        type=int,
        metavar="N",
        help="text exports: width of a column of figures",
    )
    parser.add_argument(
        "--name-width",
        type=int,
        metavar="N",
        help="display export: screen columns for the name",
    )
    parser.add_argument(
        "--alignment",
        choices=ALIGNMENTS,
        help="display export: where the name stands in them",
    )
    add_flag(
        "--hexadecimal",
        help="ledgers, statements and scripts: accept numbers like 0x1A",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


if __name__ == "__main__":
    main()
