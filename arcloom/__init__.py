"""Convert sectioned ``.net`` network files to graph tables and process them with Spark."""

from arcloom.errors import (
    CannotOpenError,
    ConvergenceError,
    NetworkFormatError,
    StoredGraphError,
)
from arcloom.graph import Graph
from arcloom.jobs.bulk import convert_folder, convert_tree
from arcloom.jobs.export import export_network
from arcloom.jobs.single import convert, read_graph, validate
from arcloom.jobs.upkeep import verify_graph
from arcloom.session import build_session
from arcloom.sources.stored import load_graph, write_graph

__all__ = [
    "CannotOpenError",
    "ConvergenceError",
    "Graph",
    "NetworkFormatError",
    "StoredGraphError",
    "build_session",
    "convert",
    "convert_folder",
    "convert_tree",
    "export_network",
    "load_graph",
    "read_graph",
    "validate",
    "verify_graph",
    "write_graph",
]
