"""Tests that intermediate table cleanup deletes only the tables in its own scope."""

from __future__ import annotations

import pytest

from millrace.llm.frames import intermediate_tables, write_intermediate
from millrace.location import Location


def test_context_manager_deletes_only_its_own_tables_even_on_error(spark):
    def create_table() -> Location:
        return Location(spark, write_intermediate(spark.range(3)).inputFiles()[0])

    preexisting = create_table()
    with pytest.raises(RuntimeError, match="made-up"), intermediate_tables(spark):
        outer = create_table()
        with intermediate_tables(spark):
            inner = create_table()
        assert outer.exists() and not inner.exists()
        raise RuntimeError("made-up failure")
    assert preexisting.exists() and create_table().exists() and not outer.exists()
