"""Load delimited text into typed, primary-keyed tables with Spark."""

import sys

from pyspark import cloudpickle

from keyload.errors import ConcurrentCommit, LoadRefused, RejectedLine
from keyload.functions.convert import Converter
from keyload.functions.split import COLLAPSE, POSITIONAL
from keyload.functions.token import with_token
from keyload.jobs.bundle import bundle_files
from keyload.jobs.deliver import deliver
from keyload.jobs.dispatch import Dispatcher
from keyload.jobs.export import export_table, import_table
from keyload.jobs.load import (
    LoadResult,
    bulk_write,
    delete_by_key,
    load,
    load_in_steps,
    load_table,
    read_sources,
    update_by_key,
)
from keyload.jobs.quality import load_whole_files, repair, report_files, validate
from keyload.jobs.requests import merge_requests, run_requests
from keyload.jobs.withdraw import withdraw_files
from keyload.operators.profile import open_files, probe_widths, profile_fields
from keyload.operators.records import scan_fields
from keyload.plans.binding import Action, Binding
from keyload.plans.catalog import Catalog
from keyload.plans.ring import Ring
from keyload.plans.spec import TableSpec
from keyload.session import build_session
from keyload.sinks.batches import Batch, Sender
from keyload.sinks.stores import CassandraSink, FolderSink, StatementSink
from keyload.sources.text import scan_text, stream_text
from keyload.streaming.run import Schedule
from keyload.streaming.tables import stream_into
from keyload.table import Table

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "COLLAPSE",
    "POSITIONAL",
    "Action",
    "Batch",
    "Binding",
    "CassandraSink",
    "Catalog",
    "ConcurrentCommit",
    "Converter",
    "Dispatcher",
    "FolderSink",
    "LoadRefused",
    "LoadResult",
    "RejectedLine",
    "Ring",
    "Schedule",
    "Sender",
    "StatementSink",
    "Table",
    "TableSpec",
    "build_session",
    "bulk_write",
    "bundle_files",
    "delete_by_key",
    "deliver",
    "export_table",
    "import_table",
    "load",
    "load_in_steps",
    "load_table",
    "load_whole_files",
    "merge_requests",
    "open_files",
    "probe_widths",
    "profile_fields",
    "read_sources",
    "repair",
    "report_files",
    "run_requests",
    "scan_fields",
    "scan_text",
    "stream_into",
    "stream_text",
    "update_by_key",
    "validate",
    "with_token",
    "withdraw_files",
]
