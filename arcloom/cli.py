"""Command-line interface to convert, validate and export network files, or run a built-in job."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

import arcloom
from arcloom.plans.catalogue import get_builtin_jobs
from arcloom.sources.stored import write_table


def _convert(spark: SparkSession, args: argparse.Namespace) -> int:
    arcloom.convert(
        spark, args.input, args.manifest, args.vertices, args.edges, args.mirrored
    )
    return 0


def _convert_folder(spark: SparkSession, args: argparse.Namespace) -> int:
    arcloom.convert_folder(spark, args.input, args.output).groupBy(
        "status"
    ).count().show()
    return 0


def _convert_tree(spark: SparkSession, args: argparse.Namespace) -> int:
    arcloom.convert_tree(spark, args.input, args.output).groupBy(
        "status"
    ).count().show()
    return 0


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    report = arcloom.verify_graph(spark, args.manifest)
    print(json.dumps(report.asDict(), indent=4))
    return 0 if report.intact else 1


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    report = write_table(arcloom.validate(spark, args.input), args.report)
    report.groupBy("severity", "code").count().show()
    return 0 if report.filter("severity = 'error'").isEmpty() else 1


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    arcloom.export_network(
        arcloom.load_graph(spark, args.manifest), args.output, args.in_parts
    )
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> int:
    job = get_builtin_jobs()[args.job]
    options = (
        {"output": args.store} if "output" in inspect.signature(job).parameters else {}
    )
    write_table(job(spark, args.data_dir, **options), args.result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arcloom", description=arcloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    convert_parser = subparsers.add_parser(
        "convert", help="store one network file as a graph"
    )
    convert_parser.add_argument("input", help="the network file")
    convert_parser.add_argument(
        "manifest", help="the JSON file that will link the two tables"
    )
    convert_parser.add_argument("vertices", help="the vertex table to create")
    convert_parser.add_argument("edges", help="the edge table to create")
    convert_parser.add_argument(
        "--mirrored", action="store_true", help="read *Edges in both directions"
    )
    convert_parser.set_defaults(action=_convert)

    folder_parser = subparsers.add_parser(
        "convert-folder", help="store a folder of small network files"
    )
    folder_parser.add_argument("input", help="the folder of network files")
    folder_parser.add_argument(
        "output", help="the folder for the tables, manifest and receipts"
    )
    folder_parser.set_defaults(action=_convert_folder)

    tree_parser = subparsers.add_parser(
        "convert-tree", help="store a tree of network files of any size"
    )
    tree_parser.add_argument("input", help="the root of the tree")
    tree_parser.add_argument(
        "output", help="the folder for the tables, manifest and receipts"
    )
    tree_parser.set_defaults(action=_convert_tree)

    verify_parser = subparsers.add_parser(
        "verify", help="check that a stored graph is intact"
    )
    verify_parser.add_argument("manifest", help="the graph's manifest")
    verify_parser.set_defaults(action=_verify)

    validate_parser = subparsers.add_parser(
        "validate", help="report all violations of one network file"
    )
    validate_parser.add_argument("input", help="the network file")
    validate_parser.add_argument("report", help="the table of violations to create")
    validate_parser.set_defaults(action=_validate)

    export_parser = subparsers.add_parser(
        "export", help="write a stored graph as network text"
    )
    export_parser.add_argument("manifest", help="the graph's manifest")
    export_parser.add_argument("output", help="the network file to create")
    export_parser.add_argument(
        "--in-parts", action="store_true", help="write a folder of ordered parts"
    )
    export_parser.set_defaults(action=_export)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of input tables"
    )
    run_parser.add_argument(
        "job", choices=sorted(get_builtin_jobs()), metavar="job", help="%(choices)s"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument("result", help="the result table to create")
    run_parser.add_argument(
        "--store", help="the folder for what the job itself stores, or resumes from"
    )
    run_parser.set_defaults(action=_run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 for invalid or unreadable input."""
    args = _build_parser().parse_args(argv)
    try:
        return args.action(spark or arcloom.build_session(), args)
    except (OSError, arcloom.NetworkFormatError, arcloom.StoredGraphError) as error:
        print(error, file=sys.stderr)
        return 1
