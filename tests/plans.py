"""Seeing every plan that some code runs, also those that end in a checkpoint or a file."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

UNSCALABLE_OPERATOR_PATTERN = "Cartesian|NestedLoop|BatchEvalPython"

_ACTIONS = {
    DataFrame: ("checkpoint", "collect", "count", "toArrow"),
    DataFrameWriter: ("save", "parquet", "saveAsTable"),
}


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan as text."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans() -> Iterator[list[str]]:
    """A list that receives the plan of each action, in any thread, while the context is open."""
    plans = []

    def noting(action):
        def run(self, *arguments, **options):
            plans.append(
                get_physical_plan(self if isinstance(self, DataFrame) else self._df)
            )
            return action(self, *arguments, **options)

        return run

    with pytest.MonkeyPatch.context() as patch:
        for owner, names in _ACTIONS.items():
            for name in names:
                patch.setattr(owner, name, noting(getattr(owner, name)))
        yield plans
