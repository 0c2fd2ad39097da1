"""Synthetic test tables with a high rate of edge cases and malformed data.

Time ranges span both DST transitions, New Year, 29 February and the operators' chunk boundaries.
The data is skewed towards one site, one row has hundreds of duplicates, and one sensor flaps for hours.
All invalid timestamps, truncated JSON and malformed pages are intentional.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from random import Random

from millrace import layout
from millrace.functions.clock import DAY, HOUR, MINUTE, QUARTER_HOUR
from millrace.sources.tables import SCHEMAS
from tests.tables import (
    LOCAL_TZ,
    WAVE_CURVE,
    make_chart_page,
    make_gauge_page,
    format_local_time,
    utc,
)

# Start time and duration of each data range, by site.
TIME_RANGES = {
    1: [
        ("2023-10-25T00:00", 6 * DAY),
        ("2023-11-07T06:00", 3 * DAY),
        ("2023-12-30T12:00", 6 * DAY),
    ],
    2: [("2024-03-26T03:00", 6 * DAY)],
    3: [("2024-02-27T18:00", 3 * DAY)],
    4: [("2023-06-21T22:30", 5 * QUARTER_HOUR)],
}
INVALID_TIMESTAMPS = (
    None,
    "",
    " ",
    "n/a",
    "2024-02-30T10:00",
    "2024-01-05T24:00:00",
    "2024-01-05T10",
    "2024-01-05T10:00+19:00",
)
NULL_AND_NON_FINITE_VALUES = (None, None, math.nan, math.inf, -math.inf)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all incremental tables and a wave curve, deterministically for a given seed."""
    generator = _TableGenerator(Random(seed))
    for site, time_ranges in TIME_RANGES.items():
        for start, duration in time_ranges:
            generator.add_stretch(site, utc(start), duration)
    generator.add_strays()
    invalid_knots = [
        {"canal_q_m3s": math.nan, "height_cm": 5.0},
        {"canal_q_m3s": 5.0, "height_cm": math.inf},
    ]
    dense_knots = [
        {"canal_q_m3s": 14 + k / 50, "height_cm": 55.0 + k % 4} for k in range(12)
    ]
    return {**generator.tables, "wave_curve": WAVE_CURVE + invalid_knots + dense_knots}


def _make_time_range(
    start: datetime, duration: timedelta, step: timedelta
) -> list[datetime]:
    return [start + k * step for k in range(duration // step + 1)]


def _simulate_flow(ts: datetime, gauge: float) -> float:
    """Simulate river flow with a flood of varying amplitude and speed every 29 hours."""
    flood_index, hours = divmod(ts.timestamp() / 3600, 29)
    amplitude = 3 + flood_index * 7 % 20
    return round(
        3
        + gauge / 2
        + amplitude * math.exp(-(((hours - 4 - gauge * 6 / amplitude**0.4) / 2) ** 2)),
        1,
    )


class _TableGenerator:
    def __init__(self, rng: Random) -> None:
        self.random = rng
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def add(self, table: str, site: int, **fields) -> None:
        rows = self.tables[table]
        rows.append(
            {
                **fields,
                SCHEMAS[table].split()[0]: len(rows) * 7919 % 100003,
                "site_id": site,
            }
        )
        if table in (
            "gauge_pages",
            "weather_responses",
            "wave_pages",
        ) and self.sometimes(0.15):
            rows.append(rows[-1])

    def number(self, value: float) -> float | None:
        return (
            self.random.choice(NULL_AND_NON_FINITE_VALUES)
            if self.sometimes(0.08)
            else float(value)
        )

    def json_number(self, value: float):
        return (
            self.random.choice([None, None, str(value), True, [value]])
            if self.sometimes(0.03)
            else value
        )

    def stamp(self, ts: datetime) -> str | None:
        if self.sometimes(0.85):
            return format_local_time(ts)
        jittered_ts = ts + self.random.choice(
            [30, 29.999999, -30, 420, 450, 480, -450, 0.5]
        ) * timedelta(seconds=1)
        variants = [
            self.random.choice(INVALID_TIMESTAMPS),
            ts.astimezone(LOCAL_TZ).isoformat(),
            ts.astimezone(timezone(-90 * MINUTE)).isoformat(timespec="minutes"),
            ts.strftime(" %Y-%m-%d %H:%MZ "),
            format_local_time(ts, "%Y-%m-%dT%H:%M"),
            format_local_time(jittered_ts, "%Y-%m-%dT%H:%M:%S.%f"),
            format_local_time(ts, "%Y-%m-%dT02:%M:%S"),
        ]
        return self.random.choice(variants)

    def add_stretch(self, site: int, start: datetime, duration: timedelta) -> None:
        outage_end = start
        for ts in _make_time_range(start, duration, QUARTER_HOUR):
            if self.sometimes(0.01):
                outage_end = ts + self.random.randint(1, 14) * QUARTER_HOUR
            for _ in range(
                (ts >= outage_end) * (1 + self.sometimes(0.6 if site == 1 else 0.05))
            ):
                self.add_observation(site, ts)
                flow = self.number(
                    min(23.0, 1.3 * _simulate_flow(ts - 4 * HOUR, 6))
                    if site != 3
                    else 7.0
                )
                self.add(
                    "canal_readings",
                    site,
                    file_name="canal.csv",
                    time_text=self.stamp(ts),
                    q_m3s=flow,
                )
            if self.sometimes(0.03):
                self.add_log_line(site, ts)
        self.add_sensor_lines(site, start, duration)
        for ts in _make_time_range(
            start + duration % DAY, duration - duration % DAY, DAY
        ):
            self.add_wave_documents(site, ts)
            self.add_history(site, ts + 7 * MINUTE)
        for run_index in range(3):
            self.add_run(site, start + duration + run_index * QUARTER_HOUR)

    def add_observation(self, site: int, ts: datetime) -> None:
        run_at = ts + self.sometimes(0.7) * timedelta(
            seconds=self.random.uniform(0, 500)
        )
        fields = {
            "collected_at": self.random.choices(
                [run_at.isoformat(), run_at.isoformat()[:19], "?"], [30, 2, 1]
            )[0]
        }
        for name in layout.CHANNELS:
            if name.startswith("gauge"):
                flow = _simulate_flow(ts, int(name[5])) + self.sometimes(
                    0.05
                ) * self.random.choice([-3.5, 0.1, 2])
                fields[name] = self.number(
                    flow if name.endswith("m3s") else round(9 * flow - 36)
                )
            else:
                is_nonzero = "rain" not in name or (
                    ts.day % 3 == 0 and 5 < ts.hour < 20
                )
                fields[name] = self.number(
                    round(self.random.uniform(0.2, 0.4), 2) * is_nonzero
                )
        fields["reservoir_w_m"] = self.number(
            self.random.choice([875.2, 875.5, 876.13, 876.5, 877])
        )
        for name in layout.TIME_COLUMNS if self.sometimes(0.97) else ():
            omit_timestamp = (
                site == 2
                and name.startswith(("gauge2", "soil"))
                or site == 3
                and name == "gauge5_q_time"
            )
            fields[name] = (
                ""
                if omit_timestamp
                else self.stamp(ts - self.sometimes(0.2) * QUARTER_HOUR)
            )
        fields[layout.AREA_RAIN_START] = self.random.choice(
            [format_local_time(ts, "%Y-%m-%d")] * 3 + ["2024-02-30", None]
        )
        self.add("observations", site, **fields)

    def height(self, ts: datetime) -> float:
        level = round(
            min(80.0, 5 * _simulate_flow(ts - 4 * HOUR, 6))
            + self.random.uniform(-1, 1),
            1,
        )
        is_flapping = ts.hour in (
            21,
            22,
            23,
            0,
            1,
            2,
            3,
            4,
            5,
            6,
            7,
            8,
        ) and ts.weekday() in (2, 3)
        return level + 45 * (
            ts.minute // 5 % 2 if is_flapping else self.sometimes(0.03)
        )

    def add_sensor_lines(self, site: int, start: datetime, duration: timedelta) -> None:
        for ts in _make_time_range(start, duration, 5 * MINUTE):
            time_text = ts.isoformat() if ts.weekday() in (2, 3) else self.stamp(ts)
            height = (
                self.height(ts)
                if ts.weekday() in (2, 3)
                else self.number(self.height(ts))
            )
            self.add(
                "wave_readings",
                site,
                metric="height",
                time_text=time_text,
                reading=height,
            )
            if self.sometimes(0.3):
                metric = self.random.choices(
                    ["temperature", "height", "Height", ""], [9, 1, 1, 1]
                )[0]
                self.add(
                    "wave_readings",
                    site,
                    metric=metric,
                    time_text=time_text,
                    reading=self.number(self.height(ts)),
                )

    def add_wave_documents(self, site: int, fetched_at: datetime) -> None:
        timestamps = _make_time_range(
            fetched_at - 30 * HOUR, self.random.choice([3, 12, 30]) * HOUR, 5 * MINUTE
        )
        bad_labels = [
            "29.02. 10:00",
            "31.04. 10:00",
            "1.1. 10:00",
            "01.01. 24:00",
            None,
            7,
        ]
        labels = [
            (
                self.random.choice(bad_labels)
                if self.sometimes(0.02)
                else format_local_time(ts, "%d.%m. %H:%M")
            )
            for ts in timestamps
        ]
        heights = [self.json_number(self.height(ts)) for ts in timestamps]
        page = make_chart_page(
            labels,
            heights,
            self.random.choice([None, [9.5], [9.5] * len(labels), heights]),
        )
        invalid_pages = [
            None,
            "<p>Back soon</p>",
            make_chart_page(labels, heights[1:]),
            make_chart_page(["x"], [1]),
            make_chart_page([], []),
        ]
        for html in (page, self.random.choice(invalid_pages)):
            self.add("wave_pages", site, fetched_at=fetched_at, html=html)

        entries = [
            {"time": self.stamp(ts), "percent": value, "note": "a ] b"}
            for ts, value in zip(timestamps, heights[:60])
        ]
        json_array = json.dumps([*entries, 5, None, *entries[:2]])
        file_contents = [
            f"\n {json_array} ",
            f"<script id='historical-swell-data'>\n{json_array} </script>",
            f"f([1], {json_array}, [2])",
            page,
        ]
        for content in (
            self.random.choice(file_contents),
            self.random.choice(["", json_array[:-9], "[]", f"x = {json_array[:99]}"]),
        ):
            self.add(
                "wave_uploads",
                site,
                uploaded_at=fetched_at,
                file_name="saved.html",
                content=content,
            )

    def portal_page(self, channel: str, latest_ts: datetime, n_rows: int) -> str | None:
        rows = []
        for k in range(n_rows):
            jitter = self.sometimes(0.1) * self.random.choice([-7, 1, 7, 8]) * MINUTE
            time = format_local_time(
                latest_ts - k * QUARTER_HOUR + jitter, "%d.%m.%Y %H:%M"
            )
            value = f"{self.random.uniform(-1, 30):.2f}".replace(".", ",")
            if self.sometimes(0.15):
                time = self.random.choice(
                    [
                        f"<i>{time}</i>",
                        time.replace(" ", "&nbsp; "),
                        "31.02.2024 10:00",
                        time[:14] + "75",
                    ]
                )
            if self.sometimes(0.2):
                value = self.random.choice(
                    [
                        "",
                        "&nbsp;",
                        "--",
                        "1.234,5",
                        "0.60",
                        "&lt; 0,1",
                        f"\n<b>{value}</b>&#160;",
                    ]
                )
            rows.append(
                ["Mean of week" if self.sometimes(0.02) else time, value]
                + [value] * ("groundwater" in channel)
            )
        page = make_gauge_page(
            rows,
            "<table><tr><td>01.01.2020 00:00</td><td>99</td></tr></table>"
            * self.sometimes(0.5),
        )
        return self.random.choices(
            [page, page.replace("td>", "TD>"), page[:-20], None], [12, 2, 1, 1]
        )[0]

    def add_response(
        self,
        site: int,
        run_at: datetime,
        kind: str,
        points: list[str],
        times: list[str],
        *variables,
    ) -> None:
        def make_location() -> dict:
            if kind == "current":
                return {
                    "current": {
                        name: self.json_number(self.random.randint(0, 30) / 10)
                        for name in variables
                    }
                }
            lengths = {
                name: self.random.choices(
                    [len(times), 0, 3, len(times) + 2], [12, 1, 1, 1]
                )[0]
                for name in variables
            }
            series = {
                name: [
                    self.json_number(self.random.randint(0, 60) / 10) for _ in range(n)
                ]
                for name, n in lengths.items()
            }
            time_values = [
                (
                    self.random.choice([None, "soon", times[0]])
                    if self.sometimes(0.02)
                    else time
                )
                for time in times
            ]
            time_values = time_values[:2] if self.sometimes(0.15) else time_values
            return {
                "daily" if kind == "daily" else "hourly": {
                    "time": time_values,
                    **series,
                }
            }

        invalid_locations = [
            {},
            None,
            {"current": 5, "hourly": [], "daily": {"time": "today"}},
            {"hourly": {"time": [], "precipitation": [1]}},
        ]
        locations = [
            (
                self.random.choice(invalid_locations)
                if self.sometimes(0.1)
                else make_location()
            )
            for _ in points
        ]
        body = json.dumps(
            self.random.choices([locations, locations[0], locations[:-1]], [8, 2, 1])[0]
        )
        body = self.random.choices(
            [body, body[:-3], None, '{"error": true}', "<html>"], [20, 1, 1, 1, 1]
        )[0]
        point_names = [
            self.random.choice([None, points[0]]) if self.sometimes(0.05) else point
            for point in points
        ]
        self.add(
            "weather_responses",
            site,
            run_at=run_at,
            kind=kind,
            points=point_names,
            body=body,
        )

    def add_history(self, site: int, fetched_at: datetime) -> None:
        for channel in self.random.sample(layout.PAGE_CHANNELS, 3) + ["gauge6_q_m3s"]:
            html = self.portal_page(channel, fetched_at - 7 * MINUTE, 120)
            self.add(
                "gauge_pages",
                site,
                run_at=fetched_at,
                channel=channel,
                history_days=2,
                html=html,
            )
        hour_start = fetched_at.replace(minute=0)
        archive_times = [
            format_local_time(ts, "%Y-%m-%dT%H:%M")
            for ts in _make_time_range(hour_start - 36 * HOUR, 36 * HOUR, HOUR)
        ]
        variables = ("precipitation", "temperature_2m", "soil_moisture_0_to_7cm")
        self.add_response(
            site,
            fetched_at,
            "archive",
            ["point1", "point2", "point8"],
            archive_times,
            *variables,
        )
        forecast_times = [
            ts.strftime("%Y-%m-%dT%H:%M")
            for ts in _make_time_range(hour_start - 2 * DAY, 6 * DAY, HOUR)
        ]
        self.add_response(
            site,
            fetched_at,
            "outlook",
            ["point7", "point1", "point9", "point4"],
            forecast_times,
            "precipitation",
        )

    def add_run(self, site: int, run_at: datetime) -> None:
        for channel in [
            *self.random.choices(layout.PAGE_CHANNELS, k=16),
            "groundwater_level_m",
            "unknown",
        ]:
            html = self.portal_page(channel, run_at.replace(minute=0), 24)
            self.add("gauge_pages", site, run_at=run_at, channel=channel, html=html)
        for _ in range(2):
            start = run_at.replace(minute=0) - self.random.choice([3, 3, 28, 50]) * HOUR
            hours = [
                format_local_time(ts, "%Y-%m-%dT%H:%M")
                for ts in _make_time_range(start, 30 * HOUR, HOUR)
            ]
            days = [
                format_local_time(ts, "%Y-%m-%d")
                for ts in _make_time_range(
                    run_at, self.random.choice([4, 7, 9]) * DAY, DAY
                )
            ]
            soil_variables = [
                f"soil_moisture_{layer}"
                for layer in self.random.sample(layout.SOIL_LAYERS, 3)
            ]
            self.add_response(
                site,
                run_at,
                "current",
                ["point1", "point9", "point2"],
                [],
                "precipitation",
                "temperature_2m",
            )
            self.add_response(
                site,
                run_at,
                "hourly",
                ["point1", "point5", "point9"],
                hours,
                "precipitation",
            )
            self.add_response(
                site,
                run_at,
                "daily",
                ["point5", "point3", "point1", "point4"],
                days,
                "precipitation_sum",
            )
            self.add_response(
                site, run_at, "soil", ["point1", "point8"], hours, *soil_variables
            )

    def add_log_line(self, site: int, ts: datetime) -> None:
        time = self.random.choice(
            [self.stamp(ts) or "", format_local_time(ts, "%Y-%m-%d")]
        )
        lines = [
            f'{time},weir_operated,"up, then ""down"""',
            f'" {time} ", drain_start , Überlauf',
            f'{time},note,5" of foam',
            f"{time},,",
            f"{time},maintenance",
            f"{time},note,one, two",
            f'{time},note,"open',
            f'{time},"shut" ,x',
            self.random.choice([time, "  ", " time,event,note"]),
        ]
        self.add("log_lines", site, line_text=self.random.choice(lines))

    def add_strays(self) -> None:
        """Add heavily duplicated rows and sites that are missing most sources."""
        for table in ("observations", "wave_readings", "canal_readings"):
            original = self.tables[table][40]
            for _ in range(300):
                self.add(table, 1, **original)
        ts = utc("2023-08-01T10:00")
        self.add("observations", 5, collected_at="never", gauge6_q_m3s=4.0)
        self.add("observations", 3, collected_at=ts.isoformat(), gauge5_q_time="n/a")
        self.add("wave_readings", 6, metric="height", time_text="n/a", reading=1.0)
        self.add(
            "wave_readings",
            6,
            metric="temperature",
            time_text=ts.isoformat(),
            reading=9.0,
        )
        self.add("log_lines", 6, line_text="2023-08-01,only the thermometer works")
        self.add_history(7, ts + 7 * MINUTE)
        self.add_wave_documents(8, ts)
        self.add_run(9, ts)
