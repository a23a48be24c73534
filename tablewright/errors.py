"""Exception types that callers can handle individually."""

from __future__ import annotations

from collections.abc import Mapping, Sequence


class TablewrightError(Exception):
    """Base class for all data and relation errors raised by the library."""


class RelationError(TablewrightError):
    """A table or view is missing, has the wrong relation type, or needs manual intervention."""


class InvalidContract(TablewrightError):
    """A contract cannot be enforced as declared."""


class ColumnMismatch(TablewrightError):
    """A DataFrame's columns do not match the table or contract schema."""

    def __init__(
        self,
        missing: Sequence[str] = (),
        extra: Sequence[str] = (),
        mistyped: Sequence[str] = (),
    ) -> None:
        self.missing = list(missing)
        self.extra = list(extra)
        self.mistyped = list(mistyped)
        mismatches = {
            "missing": missing,
            "unexpected": extra,
            "wrongly typed": mistyped,
        }
        super().__init__(
            "; ".join(
                f"{kind} columns: {', '.join(names)}"
                for kind, names in mismatches.items()
                if names
            )
        )


class ConstraintViolation(TablewrightError):
    """Rows violate constraints. ``counts`` maps violated constraint names to violation counts."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        self.counts = {name: count for name, count in counts.items() if count}
        summary = ", ".join(f"{name} ({count})" for name, count in self.counts.items())
        super().__init__(f"broken constraints: {summary}")
