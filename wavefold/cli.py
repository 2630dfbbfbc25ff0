"""Run the salary study's queries and jobs from a shell or with spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from itertools import groupby

from wavefold.catalog import Query, all_queries
from wavefold.plans.delivery.whole_study import run_study_from_csv
from wavefold.plans.uploads.loading import import_wave
from wavefold.session import build_session
from wavefold.sources.versions import VersionedFolder
from wavefold.study.forms import WAVES
from wavefold.study.importing import write_default_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to ``sys.argv[1:]``."""
    queries = all_queries()
    parser = _build_parser(list(queries))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wavefold").setLevel(logging.INFO)

    if args.command == "list":
        print("\n".join(_format_query_list(queries)))
    elif args.command == "import-wave":
        _import_csv(args.wave, args.csv_path, args.data_dir)
    elif args.command == "study":
        _run_study(dict(zip(WAVES, args.csv_paths, strict=True)), args.output)
    else:
        query = queries[args.query]
        if args.output and not _writes_output(query):
            parser.error(
                f"{args.query} has no output of its own; use --save to keep its result"
            )
        _run_query(query, args)


def _build_parser(query_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wavefold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries; those marked * take --output")

    run_parser = subparsers.add_parser(
        "run", help="run a query and show or save its result"
    )
    run_parser.add_argument("query", choices=query_names, metavar="QUERY")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output",
        help="where a job keeps its files and resumes from (default: a new shared folder)",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="store the whole result there as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show (default: 20)"
    )

    import_parser = subparsers.add_parser(
        "import-wave", help="store a form's CSV export as an input table"
    )
    import_parser.add_argument("wave", type=int, choices=WAVES)
    import_parser.add_argument("csv_path", help="the CSV file")
    import_parser.add_argument("data_dir", help="the folder for the input tables")

    study_parser = subparsers.add_parser(
        "study", help="go from the forms' CSV exports to the finished study"
    )
    study_parser.add_argument(
        "csv_paths",
        nargs=len(WAVES),
        metavar="CSV",
        help=f"the exports of {WAVES}, in this order",
    )
    study_parser.add_argument(
        "output", help="where the study is written, and resumed from"
    )
    return parser


def _format_query_list(queries: dict[str, Query]) -> Iterator[str]:
    for module, names in groupby(queries, key=lambda name: queries[name].__module__):
        yield module
        for name in names:
            label = f"{name} *" if _writes_output(queries[name]) else name
            summary = inspect.getdoc(queries[name]).splitlines()[0].replace("``", "")
            yield f"  {label:28}{summary}"


def _import_csv(wave: int, csv_path: str, data_dir: str) -> None:
    spark = build_session()
    write_default_settings(spark, data_dir)
    n_stored = import_wave(spark, data_dir, data_dir, {wave: csv_path}).count()
    for rejection in spark.read.parquet(
        f"{data_dir}/quarantine/refused_exports/wave={wave}"
    ).collect():
        raise SystemExit(
            f"{csv_path} is refused: {rejection.status} {rejection.missing_fields or ''}"
        )
    quarantine_path = f"{data_dir}/quarantine/bad_records/wave={wave}"
    print(
        f"Stored {n_stored} responses, and set {spark.read.parquet(quarantine_path).count()} aside in {quarantine_path}"
    )


def _run_study(csv_files: dict[int, str], output: str) -> None:
    spark = build_session()
    write_default_settings(spark, f"{output}/settings")
    run_study_from_csv(spark, f"{output}/settings", output, csv_files).show()


def _run_query(query: Query, args: argparse.Namespace) -> None:
    spark = build_session()
    result_df = query(
        spark, args.data_dir, **({"output": args.output} if args.output else {})
    )
    if args.save:
        destination = VersionedFolder(spark, args.save)
        destination.write(result_df)
        print(f"Saved to {destination.current()}")
        result_df = destination.read()
    result_df.show(args.rows, truncate=60)


def _writes_output(query: Query) -> bool:
    return "output" in inspect.signature(query).parameters
