"""Build, maintain, test and compare analytics tables on Spark.

This module exports the commonly used API. The underlying transformations, which take and return
plain DataFrames, are in ``tablewright.operators`` and ``tablewright.functions``.
"""

from tablewright.errors import (
    ColumnMismatch,
    ConstraintViolation,
    InvalidContract,
    RelationError,
    TablewrightError,
)
from tablewright.functions.collation import IGNORE_CASE_AND_ACCENTS
from tablewright.layout import Layout, day_of, month_of
from tablewright.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Unique,
)
from tablewright.operators.contracts import Contract, ContractColumn
from tablewright.operators.data_tests import ColumnTest, DataTest, Thresholds
from tablewright.operators.snapshots import Strategy
from tablewright.operators.summaries import Summary
from tablewright.operators.watermarks import HighWaterMark
from tablewright.plans.project import Build, BuildFailed, Project
from tablewright.plans.steps import (
    ColumnTests,
    EphemeralModel,
    IncrementalModel,
    QueryTest,
    Seed,
    Snapshot,
    Statement,
    TableModel,
    ViewModel,
)
from tablewright.session import build_session
from tablewright.sinks.incremental import IncrementalTable
from tablewright.sinks.quarantine import write_with_quarantine
from tablewright.sinks.seeds import load_seed
from tablewright.sinks.snapshots import SnapshotTable
from tablewright.sinks.summaries import SummarizedTable
from tablewright.sinks.tables import Table
from tablewright.sinks.target import WriteResult
from tablewright.sinks.views import write_view
from tablewright.sources.feeds import Feed

__all__ = [
    "IGNORE_CASE_AND_ACCENTS",
    "Build",
    "BuildFailed",
    "Check",
    "ColumnMismatch",
    "ColumnTest",
    "ColumnTests",
    "ConstraintViolation",
    "Contract",
    "ContractColumn",
    "DataTest",
    "EphemeralModel",
    "Feed",
    "ForeignKey",
    "HighWaterMark",
    "IncrementalModel",
    "IncrementalTable",
    "InvalidContract",
    "Layout",
    "NotNull",
    "PrimaryKey",
    "Project",
    "QueryTest",
    "RelationError",
    "Seed",
    "Snapshot",
    "SnapshotTable",
    "Statement",
    "Strategy",
    "SummarizedTable",
    "Summary",
    "Table",
    "TableModel",
    "TablewrightError",
    "Thresholds",
    "Unique",
    "ViewModel",
    "WriteResult",
    "build_session",
    "day_of",
    "load_seed",
    "month_of",
    "write_view",
    "write_with_quarantine",
]
