"""Load delimited text files into typed, primary-keyed tables.

A table is defined by a JSON file of TableSpec attributes and stored under ROOT/KEYSPACE/TABLE. Commands
that write to a table print a one-line JSON summary.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from keyload.errors import ConcurrentCommit, LoadRefused, RejectedLine
from keyload.functions.split import COLLAPSE, POSITIONAL, READERS
from keyload.jobs.bundle import bundle_files
from keyload.jobs.deliver import deliver
from keyload.jobs.export import export_table, import_table
from keyload.jobs.load import LoadResult, load
from keyload.jobs.quality import validate
from keyload.operators.profile import open_files
from keyload.plans.binding import Action, Binding
from keyload.plans.catalog import Catalog
from keyload.plans.ring import Ring
from keyload.plans.spec import TableSpec
from keyload.queries.listing import discover_jobs
from keyload.session import build_session
from keyload.sinks.batches import Sender
from keyload.sinks.stores import CassandraSink
from keyload.sources.text import stream_text
from keyload.streaming.run import Schedule
from keyload.streaming.tables import stream_into
from keyload.table import Table

ARGUMENTS = {
    "files": {"nargs": "+", "help": "files, folders or glob patterns"},
    "inbox": {"help": "the folder in which files arrive"},
    "folder": {"help": "the folder of the export"},
    "name": {"help": "a job, as listed by the jobs command"},
    "data": {"help": "the folder that holds the input tables"},
    "--spec": {"required": True, "help": "the JSON file that defines the table"},
    "--root": {"required": True, "help": "the folder that holds the tables"},
    "--table": {"required": True, "help": "KEYSPACE.TABLE"},
    "--columns": {
        "required": True,
        "help": "the column that each field feeds, separated by commas",
    },
    "--sep": {
        "default": ",",
        "help": "the character between fields (default: a comma)",
    },
    "--reader": {
        "choices": READERS,
        "help": "keep empty fields in place, or drop them (default: %(default)s)",
    },
    "--action": {
        "choices": [action.name.lower() for action in Action],
        "default": "insert",
    },
    "--constants": {
        "type": json.loads,
        "default": {},
        "help": "a JSON object of values that every row gets",
    },
    "--ignore-extra-fields": {
        "action": "store_true",
        "help": "load the leading fields of wider lines",
    },
    "--strict": {"action": "store_true", "help": "fail if any line is bad"},
    "--defer": {
        "action": "store_true",
        "help": "leave the changes pending instead of rewriting the table",
    },
    "--checkpoint": {
        "required": True,
        "help": "the shared folder for the stream's progress",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--output": {"required": True, "help": "a new folder for the result"},
    "--statement": {
        "required": True,
        "help": "the CQL to run for each row, with one ? for each bound column",
    },
    "--servers": {
        "default": "localhost",
        "help": "the nodes to contact first, separated by commas",
    },
    "--catalog": {
        "help": "Parquet with the store's columns, which defines --table in place of --spec"
    },
    "--ring": {
        "help": "Parquet with the store's tokens and nodes, so that each batch goes to one node"
    },
    "--first-file-id": {
        "type": int,
        "help": "the id of the first file (default: the time in nanoseconds)",
    },
    "--port": {"type": int, "default": CassandraSink.port},
    "--cluster-name": {"help": "send nothing to a cluster with another name"},
    "--writers": {
        "type": int,
        "default": Sender.writers,
        "help": "how many tasks send (default: %(default)s)",
    },
    "--batch-size": {
        "type": int,
        "default": 100,
        "help": "the rows in a batch (default: %(default)s)",
    },
}
BINDING_OPTIONS = "--columns --sep --reader --action --constants --ignore-extra-fields"


def _run_bulk_write(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bulk load files into a token-sorted table, creating the table if it does not exist."""
    table = Table.define(spark, args.root, _read_spec(args.spec), token_sorted=True)
    _print_load_summary(
        load(
            table, [(args.files, _build_binding(table.spec, args))], strict=args.strict
        )
    )


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply inserts, updates or deletes from files to an existing table."""
    table = Table.open(spark, args.root, args.table)
    _print_load_summary(
        load(
            table,
            [(args.files, _build_binding(table.spec, args))],
            strict=args.strict,
            rewrite=not args.defer,
        )
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load the files added to a directory since the last run."""
    table = Table.open(spark, args.root, args.table)
    sources = [(stream_text(spark, args.inbox), _build_binding(table.spec, args))]
    stream_into(
        table, sources, Schedule(args.checkpoint, args.interval)
    ).awaitTermination()
    _print_summary(table.latest())


def _run_send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a CQL statement on a Cassandra cluster for the latest record per key, and save the batch receipts."""
    if bool(args.spec) == bool(args.catalog and args.table):
        raise LoadRefused(
            "name the target either by --spec, or by --catalog and --table"
        )
    spec = (
        _read_spec(args.spec)
        if args.spec
        else Catalog(spark.read.parquet(args.catalog)).spec(args.table)
    )
    binding = _build_binding(spec, args)
    ring = args.ring and Ring.current(spark.read.parquet(args.ring))
    sink = CassandraSink(
        args.statement,
        binding.bound,
        args.servers.split(","),
        args.port,
        args.cluster_name,
    )
    sender = Sender(sink, args.writers, args.batch_size)
    result = deliver(
        spark, args.files, binding, sender, args.output, ring=ring, strict=args.strict
    )
    print(json.dumps({**asdict(result.counts), "n_batches": result.receipts.count()}))


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw fields of plain text files and each file's field count. No table definition is required."""
    open_files(args.files, args.sep, args.reader).write.parquet(args.output)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the lines that a load would reject, without loading anything."""
    rejects_df = validate(
        spark,
        args.files,
        _build_binding(_read_spec(args.spec), args),
        args.output,
        args.strict,
    )
    print(json.dumps({"n_rejected": rejects_df.count()}))


def _run_bundle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine small files into OUTPUT/lines.bundle, which loads faster and preserves each line's source position."""
    bundle_files(spark, args.files, args.output, args.first_file_id)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge pending changes from streaming and deferred loads into the table's data files."""
    _print_summary(Table.open(spark, args.root, args.table).compact())


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table as delimited files that can be re-imported losslessly."""
    table = Table.open(spark, args.root, args.table)
    print(
        json.dumps(
            {
                "n_set_aside": export_table(
                    table.read(), table.spec, args.folder, args.sep
                ).count()
            }
        )
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load an export into a table, creating the table if it does not exist."""
    _print_summary(
        import_table(args.folder, Table.define(spark, args.root, _read_spec(args.spec)))
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in job from the particle workload and write its result as Parquet."""
    job = discover_jobs().get(args.name)
    if job is None:
        raise LoadRefused(f"there is no job {args.name!r}")
    job(spark, args.data).write.parquet(args.output)


def _read_spec(path: str) -> TableSpec:
    try:
        return TableSpec(**json.loads(Path(path).read_text()))
    except (OSError, TypeError, json.JSONDecodeError) as error:
        raise LoadRefused(f"{path} does not define a table: {error}") from None


def _build_binding(spec: TableSpec, args: argparse.Namespace) -> Binding:
    options = {
        name: getattr(args, name)
        for name in ("sep", "reader", "constants", "ignore_extra_fields")
    }
    return Binding(
        spec, args.columns.split(","), action=Action[args.action.upper()], **options
    )


def _print_summary(table: Table, **metrics: float) -> None:
    print(
        json.dumps(
            {"table": table.spec.name, "version": table.version.number, **metrics}
        )
    )


def _print_load_summary(result: LoadResult) -> None:
    _print_summary(
        result.table, **asdict(result.counts), seconds=round(result.seconds, 2)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyload", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, arguments: str, **defaults: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            overrides = {"required": False} if argument.endswith("?") else {}
            subparser.add_argument(
                argument.rstrip("?"), **ARGUMENTS[argument.rstrip("?")] | overrides
            )
        subparser.set_defaults(handler=handler, **defaults)

    add_command(
        "bulk-write",
        _run_bulk_write,
        f"files --root --spec {BINDING_OPTIONS} --strict",
        reader=POSITIONAL,
    )
    add_command(
        "load",
        _run_load,
        f"files --root --table {BINDING_OPTIONS} --strict --defer",
        reader=COLLAPSE,
    )
    add_command(
        "stream",
        _run_stream,
        f"inbox --root --table {BINDING_OPTIONS} --checkpoint --interval",
        reader=COLLAPSE,
    )
    cluster_options = (
        "--statement --servers --port --cluster-name --ring --writers --batch-size"
    )
    add_command(
        "send",
        _run_send,
        f"files --spec? --catalog --table? {BINDING_OPTIONS} {cluster_options} --strict --output",
        reader=COLLAPSE,
    )
    add_command("scan", _scan, "files --sep --reader --output", reader=COLLAPSE)
    add_command(
        "validate",
        _run_validate,
        f"files --spec {BINDING_OPTIONS} --strict --output",
        reader=POSITIONAL,
    )
    add_command("bundle", _run_bundle, "files --output --first-file-id")
    add_command("compact", _run_compact, "--root --table")
    add_command("export", _run_export, "folder --root --table --sep")
    add_command("import", _run_import, "folder --root --spec")
    add_command("run", _run, "name data --output")
    subparsers.add_parser(
        "jobs", help="List the ready-made jobs of the particle workload."
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:24} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        args.handler(build_session(), args)
    except (LoadRefused, RejectedLine, ConcurrentCommit) as error:
        print(f"keyload: {error}", file=sys.stderr)
        return 1
    return 0
