"""Helpers for building small input tables and collecting results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from millrace.functions.clock import LOCAL_ZONE, MINUTE, QUARTER_HOUR
from millrace.layout import PAGE_CHANNELS
from millrace.sources.tables import SCHEMAS

LOCAL_TZ = ZoneInfo(LOCAL_ZONE)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def _describe_channel(name: str) -> dict:
    station = name.rsplit("_", 1 if "rain" in name else 2)[0]
    kind = {"m3s": "flow", "cm": "level", "mm": "rain"}.get(
        name.rsplit("_", 1)[1], station
    )
    return {
        "channel": name,
        "station": station,
        "kind": kind,
        "scale": 0.1 if kind == "rain" else 1.0,
    }


CHANNELS = [_describe_channel(name) for name in PAGE_CHANNELS]
MANUAL_TABLES = {"catchment_settings", "gauge_order"}
WAVE_CURVE = [
    {"canal_q_m3s": x, "height_cm": y}
    for x, y in ((0.0, 0.0), (12.0, 50.0), (24.0, 86.0))
]


def utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def format_local_time(timestamp: datetime, pattern: str = "%Y-%m-%dT%H:%M:%S") -> str:
    """Format a timestamp in the local time zone."""
    return timestamp.astimezone(LOCAL_TZ).strftime(pattern)


def write_file(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file using the input table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in map(str.split, SCHEMAS[table].split(", "))
        }
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables. Omitted tables get default rows or are empty; omitted manual tables are skipped."""
    tables = {"channels": CHANNELS, "wave_curve": WAVE_CURVE, **tables}
    for name in SCHEMAS.keys() - (MANUAL_TABLES - tables.keys()):
        write_file(
            data_dir / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def append_rows(data_dir: str, table: str, *rows: dict) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    write_file(
        table_dir / f"landed-{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_gauge_page(rows: Iterable[Sequence[str]], extra_table_html: str = "") -> str:
    """Build a portal HTML page with a menu, an optional extra table and a data table of the given rows."""
    body = "\n".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<html><table><tr><td>Menu</td></tr></table>{extra_table_html}<table><tr><th>Date</th></tr>{body}</table></html>"


def make_chart_page(
    labels: Sequence, heights: Sequence, temperatures: Sequence | None = None
) -> str:
    """Build a report page with the given arrays embedded in its chart script."""
    series = {"Swell (cm)": heights, "Temperatur": temperatures}
    datasets = "".join(
        f"{{ label: '{name}',\n data: {json.dumps(values)},\n width: 2 }},\n"
        for name, values in series.items()
        if values is not None
    )
    return f"<script>plot({{\nlabels: {json.dumps(labels)},\ndatasets: [\n{datasets}]}})</script>"


def make_observation(obs_id, timestamp, **column_values):
    return {
        "obs_id": obs_id,
        "site_id": 1,
        "collected_at": timestamp.isoformat(),
        **column_values,
    }


def make_height_lines(start_time, heights, first_id=0):
    return [
        {
            "line_id": first_id + n,
            "site_id": 1,
            "metric": "height",
            "time_text": (start_time + n * 5 * MINUTE).isoformat(),
            "reading": height_cm,
        }
        for n, height_cm in enumerate(heights)
    ]


def make_report_page(page_id, start_time, heights):
    labels = [
        format_local_time(start_time + n * 5 * MINUTE, "%d.%m. %H:%M")
        for n in range(len(heights))
    ]
    html = make_chart_page(labels, heights, [9] * len(heights))
    return {
        "page_id": page_id,
        "site_id": 1,
        "fetched_at": start_time + len(heights) * 5 * MINUTE,
        "html": html,
    }


def make_live_page(page_id, run_at, channel="gauge6_q_m3s"):
    html = make_gauge_page([(format_local_time(run_at, "%d.%m.%Y %H:%M"), "4,5")])
    return {
        "page_id": page_id,
        "site_id": 1,
        "run_at": run_at,
        "channel": channel,
        "html": html,
    }


def make_river_rows(
    slots: range, upper: Sequence[int], lower: Sequence[int], first_id: int = 0
) -> list[dict]:
    """Build 15-minute observations for two gauges, with a 90-minute flood starting at each given hour."""
    start_time = utc("2024-01-01T00:00")
    flood_hours = {"gauge5_q_m3s": upper, "gauge6_q_m3s": lower}

    def compute_flows(slot):
        return {
            channel: 1.0
            + 4 * any(0 <= slot - 4 * hour < 6 for hour in flood_hours[channel])
            for channel in flood_hours
        }

    return [
        make_observation(
            first_id + slot, start_time + slot * QUARTER_HOUR, **compute_flows(slot)
        )
        for slot in slots
    ]
