"""Command-line interface. Arguments are validated before starting Spark or accessing any data."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pannier.jobs.ingest import ingest_pair_files
from pannier.jobs.mining import METHODS, MiningRequest, mine_pair_files, run_mining
from pannier.jobs.reporting import REPORT_NAME, report_on_pair_files
from pannier.plans.catalog import analyses
from pannier.session import get_session
from pannier.sources.itemset_tables import FORMATS
from pannier.sources.storage import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. On invalid arguments or input, print the error and exit with status 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (ValueError, FileExistsError) as exc:
        parser.exit(2, f"{parser.prog}: error: {exc}\n")


def _build_mining_request(args: argparse.Namespace) -> MiningRequest:
    return MiningRequest(
        args.case, args.support, args.max_size, args.method, args.chunks, args.budget
    )


def _run_report(args: argparse.Namespace) -> None:
    request = _build_mining_request(args)
    options = {"strict": args.strict, "one_file": args.one_file}
    result = report_on_pair_files(
        get_session(), args.input, args.output, request, args.name, **options
    )
    print(f"{result.n_malformed} malformed lines")
    print(f"{args.output}/{args.name}")


def _run_mine(args: argparse.Namespace) -> None:
    job_args = (args.input, args.output, _build_mining_request(args), args.format)
    if args.text:
        result = mine_pair_files(get_session(), *job_args, strict=args.strict)
        print(f"{result.n_malformed} malformed lines")
    else:
        result = run_mining(get_session(), *job_args)
    print(f"{result.itemsets.count()} itemsets in {args.output}/itemsets")


def _run_ingest(args: argparse.Namespace) -> None:
    pairs = ingest_pair_files(get_session(), args.input, args.output, args.strict)
    print(f"{pairs.count()} distinct pairs in {args.output}/pairs")


def _run_analyze(args: argparse.Namespace) -> None:
    analysis = analyses()[args.name]
    accepts_output = "output" in inspect.signature(analysis).parameters
    result = analysis(
        get_session(), args.input, **({"output": args.output} if accepts_output else {})
    )
    replace_table(result, f"{args.output}/result")
    print(f"{args.output}/result")


def _list_analyses(_: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(func).splitlines()[0] for name, func in analyses().items()
    }
    print("\n".join(f"{name:28}{summary}" for name, summary in summaries.items()))


def _build_parser() -> argparse.ArgumentParser:
    io_options = argparse.ArgumentParser(add_help=False)
    io_options.add_argument("--input", required=True, help="the file or folder to read")
    io_options.add_argument(
        "--output",
        type=lambda uri: uri.rstrip("/"),
        required=True,
        help="the folder to write into",
    )

    mining_options = argparse.ArgumentParser(add_help=False)
    mining_options.add_argument(
        "--case",
        type=int,
        default=1,
        help="1 for sets of businesses, 2 for sets of users",
    )
    mining_options.add_argument(
        "--support", type=int, required=True, help="baskets that must hold a set"
    )
    mining_options.add_argument(
        "--max-size", type=int, help="the largest size of set; all by default"
    )
    mining_options.add_argument(
        "--chunks", type=int, default=2, help="chunks of a two-pass run"
    )
    mining_options.add_argument(
        "--budget", type=int, help="refuse if more sets than this are expected"
    )
    mining_options.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="fail on any malformed line of a pair file (the default), or set such lines aside",
    )

    parser = argparse.ArgumentParser(
        prog="pannier", description="Find what occurs together."
    )
    subparsers = parser.add_subparsers(required=True)

    report_parser = subparsers.add_parser(
        "report",
        parents=[io_options, mining_options],
        help="turn pair files into the text report",
    )
    report_parser.add_argument("--name", default=REPORT_NAME, help="the report's name")
    report_parser.add_argument(
        "--one-file", action="store_true", help="join the report's parts"
    )
    report_parser.set_defaults(command=_run_report, method="son")

    mine_parser = subparsers.add_parser(
        "mine",
        parents=[io_options, mining_options],
        help="turn pairs into a table of itemsets",
    )
    mine_parser.add_argument(
        "--text", action="store_true", help="read pair files, not a Parquet table"
    )
    mine_parser.add_argument("--method", choices=METHODS, default=METHODS[0])
    mine_parser.add_argument("--format", choices=FORMATS, default=FORMATS[0])
    mine_parser.set_defaults(command=_run_mine)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[io_options],
        help="turn pair files into a Parquet table of pairs",
    )
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on any malformed line"
    )
    ingest_parser.set_defaults(command=_run_ingest)

    analyze_parser = subparsers.add_parser(
        "analyze",
        parents=[io_options],
        help="run a ready-made analysis on a folder of tables",
    )
    analyze_parser.add_argument(
        "name", choices=analyses(), metavar="name", help="as shown by 'list'"
    )
    analyze_parser.set_defaults(command=_run_analyze)

    subparsers.add_parser("list", help="list the ready-made analyses").set_defaults(
        command=_list_analyses
    )
    return parser
