"""Example test cases for the jobs: synthetic input rows and hand-computed expected results."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Example:
    """A job's raw input tables and its expected output rows for a subset of columns."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
