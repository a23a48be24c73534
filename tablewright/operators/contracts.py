"""Data contracts: the columns, types and constraints a relation guarantees to its consumers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import get_args

from pyspark.errors import ParseException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    CharType,
    DataType,
    DecimalType,
    IntegralType,
    NullType,
    StructType,
    VarcharType,
)

from tablewright.errors import ColumnMismatch, InvalidContract
from tablewright.functions.sql import quote_identifier
from tablewright.functions.types import parse_spark_type, type_family, wider_type
from tablewright.operators.columns import align_columns
from tablewright.operators.constraints import (
    Check,
    Constraint,
    Neighbours,
    NotNull,
    PrimaryKey,
    Unique,
    enforce,
)


@dataclass(frozen=True)
class ContractColumn:
    """A column definition and its column-level constraints."""

    name: str
    data_type: str | None
    not_null: bool = False
    unique: bool = False
    primary_key: bool = False
    checks: Sequence[str] = ()

    def constraints(self) -> list[Constraint]:
        """Return the declared constraints, plus type-implied checks that Spark does not enforce."""
        declared_type = self.declared_type()
        column = quote_identifier(self.name)
        flags = {
            NotNull: self.not_null,
            Unique: self.unique,
            PrimaryKey: self.primary_key,
        }
        constraints: list[Constraint] = [
            kind([self.name]) for kind, enabled in flags.items() if enabled
        ]
        constraints.extend(Check(expression) for expression in self.checks)
        if self._is_unsigned:
            constraints.append(Check(f"{column} >= 0", f"unsigned ({self.name})"))
        if isinstance(declared_type, (VarcharType, CharType)):
            constraints.append(
                Check(
                    f"length({column}) <= {declared_type.length}",
                    f"length ({self.name})",
                )
            )
        return constraints

    def declared_type(self) -> DataType:
        """Parse ``data_type`` into a Spark type."""
        try:
            return parse_spark_type(self.data_type)
        except ParseException as error:
            raise InvalidContract(
                f"unknown type {self.data_type!r} of {self.name}"
            ) from error

    def stored_type(self, actual_type: DataType) -> DataType | None:
        """Return the storage type for ``actual_type``, or ``None`` if it is incompatible.

        Any width within a type family is accepted, so numeric types are not narrowed and temporal
        types are preserved. Only a decimal with explicit precision is cast to exactly the declared
        type.
        """
        declared_type = self.declared_type()
        if isinstance(actual_type, NullType):
            return declared_type
        if self._is_unsigned and isinstance(actual_type, IntegralType):
            return wider_type(declared_type, actual_type)
        if type_family(declared_type) != type_family(actual_type):
            return None
        if isinstance(declared_type, DecimalType):
            return declared_type if "(" in self.data_type else actual_type
        return wider_type(actual_type, declared_type)

    @property
    def _is_unsigned(self) -> bool:
        return self.data_type.lower().endswith("unsigned")


@dataclass(frozen=True)
class Contract:
    """An ordered list of typed columns, plus table-level constraints."""

    columns: Sequence[ContractColumn]
    constraints: Sequence[Constraint] = ()

    def __post_init__(self) -> None:
        if untyped := [column.name for column in self.columns if not column.data_type]:
            raise InvalidContract(f"columns without a type: {', '.join(untyped)}")
        if len({name.lower() for name in self.names}) < len(self.names):
            raise InvalidContract(
                f"a column is declared twice: {', '.join(self.names)}"
            )

    def to_json(self) -> str:
        """Serialize to JSON, omitting foreign keys to DataFrames, which have no table name."""
        serializable = (
            c for c in self.constraints if isinstance(getattr(c, "parent", ""), str)
        )
        constraints = [{"kind": type(c).__name__, **vars(c)} for c in serializable]
        return json.dumps(
            {"columns": list(map(vars, self.columns)), "constraints": constraints}
        )

    @classmethod
    def from_json(cls, json_str: str) -> Contract:
        """Deserialize a contract from the output of ``to_json``."""
        payload = json.loads(json_str)
        constraint_types = {kind.__name__: kind for kind in get_args(Constraint)}
        return cls(
            [ContractColumn(**column) for column in payload["columns"]],
            [
                constraint_types[constraint.pop("kind")](**constraint)
                for constraint in payload["constraints"]
            ],
        )

    def with_constraints_of(self, other: Contract) -> Contract:
        """Return a copy of this contract that also includes the constraints of ``other``."""
        existing = self.all_constraints()
        added = [
            constraint
            for constraint in other.all_constraints()
            if constraint not in existing
        ]
        return Contract(self.columns, [*self.constraints, *added])

    @property
    def names(self) -> list[str]:
        """The column names in declaration order."""
        return [column.name for column in self.columns]

    def all_constraints(self) -> list[Constraint]:
        """Return the column-level constraints followed by the table-level constraints."""
        return [
            *(c for column in self.columns for c in column.constraints()),
            *self.constraints,
        ]

    def schema_for(self, df: DataFrame) -> StructType:
        """Resolve the storage schema for ``df`` without reading any data.

        Raises ``ColumnMismatch`` if names or type families differ from the contract.
        """
        undeclared = {field.name.lower(): field for field in df.schema}
        schema, missing, mistyped = StructType(), [], []
        for column in self.columns:
            field = undeclared.pop(column.name.lower(), None)
            if field is None:
                missing.append(column.name)
            elif (data_type := column.stored_type(field.dataType)) is None:
                mistyped.append(column.name)
            else:
                schema.add(column.name, data_type)
        if missing or undeclared or mistyped:
            raise ColumnMismatch(
                missing, [field.name for field in undeclared.values()], mistyped
            )
        return schema

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the schema of ``df`` and align its columns with the contract."""
        return align_columns(df, self.schema_for(df))

    def enforce(self, df: DataFrame, existing: Neighbours | None = None) -> None:
        """Raise ``ConstraintViolation`` if ``df`` is invalid or conflicts with ``existing`` rows."""
        enforce(df, self.all_constraints(), existing)
