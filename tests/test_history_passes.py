"""Merging older history computes its counts by reusing the readings already derived for each analysis."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from millrace.operators.rolling import sliding_median
from millrace.plans import floods
from millrace.queries.collector import merge_older_history
from tests.tables import make_river_rows, collect_rows, write_tables
from tests.test_history import make_collector_file


def test_readings_are_derived_once_per_analysis(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(floods, "flow_readings", Mock(wraps=floods.flow_readings))
    rows = make_river_rows(range(360), upper=[10, 78], lower=[12, 80])
    source = write_tables(
        tmp_path,
        observations=rows[200:],
        observation_files=[make_collector_file(1, rows[:201])],
    )
    merged_df = merge_older_history(spark, source).where("gauge = 5")
    assert collect_rows(
        merged_df, "readings_before", "readings_after", "events_before", "events_after"
    ) == [(160, 360, 1, 2)]
    assert floods.flow_readings.call_count == 2


@pytest.mark.parametrize("length", [1, 500, 2**15 - 95, 2**15])
def test_rank_based_sliding_median_is_exact_for_any_segment_length(length):
    flows = np.random.default_rng(length).normal(size=length).round(1)
    flows[3::7] = flows[100:300] = np.nan
    expected = pd.Series(flows).rolling(96, min_periods=1).median()
    np.testing.assert_array_equal(sliding_median(flows, 96)[0], expected)
