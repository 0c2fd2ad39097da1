"""The refresh stream writes its initial backlog only once."""

from __future__ import annotations

from unittest.mock import Mock

from millrace.queries.streams import stream_wave_refresh
from millrace.streaming import sensor
from tests.compare import assert_same_rows, run_sql_query


def test_first_batch_does_not_materialize_an_extra_copy_of_readings(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr(sensor, "materialize", Mock(wraps=sensor.materialize))
    assert_same_rows(
        stream_wave_refresh(spark, awkward_folder),
        run_sql_query("stream_wave_refresh", awkward_folder),
    )
    assert not any(
        "reading" in call.args[0].columns for call in sensor.materialize.call_args_list
    )
