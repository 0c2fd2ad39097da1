"""Rainfall is aggregated in wide format, without shuffling by rain gauge."""

from __future__ import annotations

import re

from millrace.queries.river import model_versus_ground_rain
from tests.plans import get_physical_plan


def test_rows_are_unpivoted_by_gauge_only_after_the_last_shuffle(spark, awkward_folder):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*",
        get_physical_plan(model_versus_ground_rain(spark, awkward_folder)),
    )
    assert shuffles and not any("rain_gauge" in shuffle for shuffle in shuffles)
