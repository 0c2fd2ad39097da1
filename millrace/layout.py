"""A site's stations and weather points, and the schema of the collector's observations."""

from __future__ import annotations

# Gauges are numbered from upstream to downstream. The canal branches off just below the main gauge.
GAUGES = (1, 2, 3, 4, 5, 6, 7)
MAIN_GAUGE = 6
GAUGE_STATIONS = tuple(f"gauge{gauge}" for gauge in GAUGES)
STATIONS = (*GAUGE_STATIONS, "tributary")

# Maps each ground rain gauge to its nearby weather point.
RAIN_GAUGE_POINTS = {1: "point1", 2: "point3", 3: "point7"}

RAIN_POINTS = ("point1", "point3", "point7", "point8", "point9", "point10")
TEMPERATURE_POINTS = ("point1", "point9")
SOIL_POINTS = ("point1", "point8")
SOIL_LAYERS = ("0_to_7cm", "7_to_28cm", "28_to_100cm", "100_to_255cm")

AREA_RAIN_START = "forecast_area_rain_start_date"
AREA_RAIN_COLUMNS = tuple(f"forecast_area_rain_d{day}_mm" for day in range(8))
SOIL_COLUMNS = tuple(
    f"soil_moist_{point}_{layer}" for point in SOIL_POINTS for layer in SOIL_LAYERS
)
FLOW_COLUMNS = {gauge: f"gauge{gauge}_q_m3s" for gauge in GAUGES}
MAIN_FLOW = FLOW_COLUMNS[MAIN_GAUGE]


def station_channels(*stations: str) -> tuple[str, ...]:
    """Return the flow and level column names for each station."""
    return tuple(
        f"{station}_{suffix}" for station in stations for suffix in ("q_m3s", "w_cm")
    )


def _flow_columns(station: str) -> tuple[str, str]:
    return f"{station}_q_m3s", f"{station}_q_time"


def _level_columns(station: str) -> tuple[str, str]:
    return f"{station}_w_cm", f"{station}_w_time"


def _flow_and_level_columns(*stations: str) -> list[str]:
    return [
        name
        for station in stations
        for name in (*_flow_columns(station), *_level_columns(station))
    ]


# New columns are only ever appended, so the header of any older file is a prefix of this tuple.
COLUMNS = (
    "collected_at",
    *_flow_columns("gauge6"),
    *_flow_and_level_columns("gauge7"),
    "rain_point9_mm",
    "rain_point3_mm",
    "rain_point10_mm",
    "temp_point9_c",
    "forecast_rain_point9_24h_mm",
    "forecast_rain_point9_6h_mm",
    *_flow_and_level_columns("gauge5"),
    "reservoir_w_m",
    "reservoir_w_time",
    "rain_point1_mm",
    "rain_point8_mm",
    "temp_point1_c",
    "forecast_rain_point1_24h_mm",
    "forecast_rain_point1_6h_mm",
    *_flow_and_level_columns("tributary"),
    "rain_point7_mm",
    *(
        f"ground_rain{gauge}_{suffix}"
        for gauge in RAIN_GAUGE_POINTS
        for suffix in ("mm", "time")
    ),
    *(
        f"forecast_rain_point{point_id}_{hours}h_mm"
        for point_id in range(2, 8)
        for hours in (6, 24)
    ),
    *SOIL_COLUMNS,
    "soil_moisture_time",
    *_level_columns("gauge6"),
    *_flow_and_level_columns("gauge3", "gauge1", "gauge2", "gauge4"),
    AREA_RAIN_START,
    *AREA_RAIN_COLUMNS,
    "groundwater_level_m",
    "groundwater_depth_m",
    "groundwater_time",
)

TIME_COLUMNS = tuple(name for name in COLUMNS if name.endswith("_time"))

# A channel is a numeric column.
CHANNELS = tuple(
    name
    for name in COLUMNS
    if name not in ("collected_at", AREA_RAIN_START, *TIME_COLUMNS)
)

# Maps each channel to its measurement timestamp column. Unlisted channels use the run's start time.
TIME_COLUMN_BY_CHANNEL = {
    **dict(map(_flow_columns, STATIONS)),
    **dict(map(_level_columns, STATIONS)),
    "reservoir_w_m": "reservoir_w_time",
    **{
        f"ground_rain{gauge}_mm": f"ground_rain{gauge}_time"
        for gauge in RAIN_GAUGE_POINTS
    },
    **dict.fromkeys(SOIL_COLUMNS, "soil_moisture_time"),
    "groundwater_level_m": "groundwater_time",
    "groundwater_depth_m": "groundwater_time",
}

# Maps a channel to the weather archive (point, variable) that can serve as its fallback.
ARCHIVE_SOURCE_BY_CHANNEL = {
    **{f"rain_{point}_mm": (point, "precipitation") for point in RAIN_POINTS},
    **{f"temp_{point}_c": (point, "temperature_2m") for point in TEMPERATURE_POINTS},
    **{
        f"soil_moist_{point}_{layer}": (point, f"soil_moisture_{layer}")
        for point in SOIL_POINTS
        for layer in SOIL_LAYERS
    },
}

GAUGE_CHANNELS = station_channels(*GAUGE_STATIONS)
PAGE_CHANNELS = tuple(
    name
    for name in TIME_COLUMN_BY_CHANNEL
    if name not in (*SOIL_COLUMNS, "groundwater_depth_m")
)
WEATHER_CHANNELS = tuple(name for name in COLUMNS if name in ARCHIVE_SOURCE_BY_CHANNEL)

OBSERVATION_TYPES = {
    "obs_id": "bigint",
    "site_id": "bigint",
    **{name: "double" if name in CHANNELS else "string" for name in COLUMNS},
}
OBSERVATION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in OBSERVATION_TYPES.items()
)
