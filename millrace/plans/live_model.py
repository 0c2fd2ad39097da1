"""Live wave forecast model, for current or historical issue times.

The flow at the main gauge is measured or estimated by three consecutive branches:

``gauge``
    measured at the main gauge;
``upstream``
    already measured upstream, and applied as a relative change to the last measured flow;
``recession``
    past the last measurement, decaying towards the base flow, with forecast rain added at the canal.

The flow is routed to the canal, with shorter travel times at higher flows, and converted to a height using the canal
and wave curves. The height is then bias-corrected using the residuals of the last three days.

Time is indexed in 15-minute *steps*. A *parcel* is the water that passes a gauge in one step. The model first computes
its point-in-time state at every step. Each forecast issue starts from its step's state and the parcels still in transit.
Windows are partitioned by site and ``period``, so partition size is bounded by time, regardless of a site's data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lag,
    last,
    least,
    lit,
    nanvl,
    rint,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millrace import layout
from millrace.functions.clock import (
    DAY,
    HOUR,
    QUARTER_HOUR,
    WEEK,
    ceil_to,
    floor_to,
    shift,
    interval_index,
    interval_start,
)
from millrace.functions.columns import with_pushdown_barrier
from millrace.functions.curves import Knots, interpolate_fixed, interpolate_per_row
from millrace.functions.numbers import TOLERANCE, clip, round_half_up
from millrace.operators.joins import LookupTable, shuffle_join
from millrace.operators.merge import union_all
from millrace.operators.transit import with_latest_arrival
from millrace.plans import live_fits
from millrace.plans.alignment import align_sources
from millrace.plans.calibration import SANE_LIMIT
from millrace.plans.canal_forecast import (
    RAIN_GAIN,
    recession_factor,
    river_to_canal_flow,
)
from millrace.plans.live_fits import PERIOD_KEY
from millrace.plans.observations import readings_by_instant
from millrace.plans.rain import CANAL_LAG
from millrace.plans.surfing import is_open
from millrace.plans.travel_times import NOMINAL_FLOW
from millrace.plans.wave_forecast import (
    BIAS_SPANS,
    BIAS_WEIGHTS,
    UPSTREAM_GAUGE,
    UPSTREAM_TRAVEL_H,
    high_enough,
)
from millrace.session import MAX_PARTITIONS, materialize

LOOK_BACK = 3 * DAY
LOOK_AHEAD = 3 * DAY

# History needed to forecast a slot: three days of residuals, plus the water that was in transit before then.
WARMUP_PERIOD = 5 * DAY

# A site is ``stale`` if its latest main gauge reading is older than this.
STALE_AFTER = 6 * HOUR

# Fallback exponent for sections with too few flood events to fit.
DEFAULT_EXPONENT = 0.25

# Steps are exploded into parcels and future steps after the shuffle, so Spark can't size tasks by the final row count.
# At this many steps per task, the exploded rows can still be sorted in memory.
STEPS_PER_TASK = 40_000

_STEPS_PER_HOUR = HOUR // QUARTER_HOUR
_ISSUE_KEY = (*PERIOD_KEY, "issue")
_CURVE_COLUMNS = ("canal_bend", "wave_bend", "capacity_q")
_MAIN_LAW_COLUMN = f"law{layout.MAIN_GAUGE}"

# Columns retained per step: a forecast's initial state, in-transit and arrived parcels, and the nowcast.
_INITIAL_STATE_COLUMNS = (
    "gauge",
    "horizon",
    "base_q",
    _MAIN_LAW_COLUMN,
    "correction_cm",
    "known_at",
)
_ARRIVAL_COLUMN_MAP = {"from_upstream": "at_gauge", "from_gauge": "at_canal"}
_NOWCAST_COLUMNS = ("estimated_canal_q", "model_cm", "clamped")
_STEP_COLUMNS = (*PERIOD_KEY, "step", "first_issue", "last_issue")


@dataclass(frozen=True)
class ModelLimits:
    """Bounds that keep fits from few flood events plausible. Forecasts limited by them are flagged as ``clamped``."""

    exponent: tuple[float, float] = (0.0, 0.6)
    section_hours: tuple[float, float] = (0.25, 12.0)
    canal_q: float = 100.0


def river_slots(observations: DataFrame) -> DataFrame:
    """Return the latest ``main_q`` and ``upstream_q`` per site and 15-minute interval ending at ``slot``."""
    flow_columns = {
        "main_q": layout.MAIN_FLOW,
        "upstream_q": layout.FLOW_COLUMNS[UPSTREAM_GAUGE],
    }
    latest_flows = (
        clip(
            expr(f"max_by({column}, if({column} IS NULL, NULL, measured_at))"),
            -SANE_LIMIT,
            SANE_LIMIT,
        ).alias(name)
        for name, column in flow_columns.items()
    )
    readings = readings_by_instant(observations, list(flow_columns.values()))
    return readings.groupBy(
        "site_id", ceil_to("measured_at", QUARTER_HOUR).alias("slot")
    ).agg(*latest_flows)


def live_forecast(
    latest_runs: DataFrame,
    river: DataFrame,
    measurements: Sequence[DataFrame],
    arrivals: DataFrame,
    fits: DataFrame,
    wave_knots: Knots,
    limits: ModelLimits = ModelLimits(),
    look_back: timedelta = LOOK_BACK,
    look_ahead: timedelta = LOOK_AHEAD,
) -> DataFrame:
    """Return forecast and measured values for every 15-minute slot around each site's ``now_at``.

    ``river`` is the output of :func:`river_slots`, ``measurements`` are the sources of ``canal_q`` and ``height_cm``,
    and ``arrivals`` is the latest rain index. For ``fits``, see :func:`live_fits.constants`.

    A site's ``status`` is ``ok``, ``stale`` if its latest main gauge reading (``gauge_at``) is over six hours old, or
    ``no_gauge`` if there is none. Slots before the gauge's first reading have no forecast.
    ``estimated_canal_q`` is always derived from the river flow, because the canal exports end before ``now_at`` and
    the bias correction must remain valid for later slots.
    """
    sites = LookupTable(
        latest_runs.select("site_id", floor_to("now_at", QUARTER_HOUR).alias("period")),
        ["site_id"],
    )

    def filter_to_range(df: DataFrame, time_column: str) -> DataFrame:
        in_range = col(time_column).between(
            shift("period", -look_back - WARMUP_PERIOD),
            shift("period", look_ahead + HOUR),
        )
        return sites.attach_to(df).where(in_range)

    known_at = least(ceil_to("slot", WEEK), "period")
    river_history = (
        sites.attach_to(river).where("slot <= period").withColumn("known_at", known_at)
    )
    measured = materialize(
        align_sources(
            *(
                filter_to_range(source, "measured_at").drop("period")
                for source in measurements
            )
        )
    )
    model = LiveModel(
        sites.table.withColumns(
            {"first_issue": col("period"), "last_issue": col("period")}
        ),
        union_all(filter_to_range(river, "slot"), sites.attach_to(measured)),
        filter_to_range(arrivals, "arrival_at").withColumn("known_at", col("period")),
        union_all(
            sites.attach_to(fits), live_fits.river_constants(river_history, sites.table)
        ),
        wave_knots,
        limits,
        look_back,
    )
    status = (
        when(col("last_at").isNull(), "no_gauge")
        .when(col("last_at") < shift("period", -STALE_AFTER), "stale")
        .otherwise("ok")
    )
    forecasts = model.forecasts(range(1, look_ahead // QUARTER_HOUR + 1)).drop(
        "issued_at"
    )
    series = (
        model.nowcasts()
        .where(col("slot") >= shift("period", -look_back))
        .unionByName(forecasts)
    )
    enriched = shuffle_join(
        series, model.constants.select(*PERIOD_KEY, "last_at"), PERIOD_KEY
    )
    return shuffle_join(enriched, measured, ["site_id", "slot"], "left").select(
        "site_id",
        "slot",
        col("period").alias("issued_at"),
        "branch",
        "river_q",
        "travel_h",
        "estimated_canal_q",
        col("canal_q").alias("measured_canal_q"),
        "model_cm",
        "correction_cm",
        "forecast_cm",
        col("height_cm").alias("measured_cm"),
        coalesce(high_enough("forecast_cm") & is_open("slot"), lit(False)).alias(
            "surfable"
        ),
        status.alias("status"),
        col("last_at").alias("gauge_at"),
        "clamped",
    )


class LiveModel:
    """Model state at every step of ``periods``, from the warm-up before ``first_issue`` through ``last_issue``.

    All inputs have ``site_id`` and ``period`` columns. ``readings`` has a ``slot`` with ``main_q``, ``upstream_q`` or
    ``height_cm``. ``rain`` has an hourly ``arrival_at``, its ``rain_index``, and ``known_at``, the time its outlook
    became available. For ``fits``, see :func:`live_fits.constants`. State is point-in-time correct: no step uses a
    later reading or outlook.
    """

    def __init__(
        self,
        periods: DataFrame,
        readings: DataFrame,
        rain: DataFrame,
        fits: DataFrame,
        wave_knots: Knots,
        limits: ModelLimits = ModelLimits(),
        look_back: timedelta = timedelta(0),
    ) -> None:
        self._wave_knots = wave_knots
        self._limits = limits
        self._rain = materialize(
            rain.select(*PERIOD_KEY, "known_at", "arrival_at", "rain_index")
        )
        issue_ranges = periods.withColumns(
            {name: _step_index(name) for name in ("first_issue", "last_issue")}
        )
        fitted_params = live_fits.constants(union_all(periods, fits), wave_knots)
        self.constants = materialize(
            shuffle_join(issue_ranges, fitted_params, PERIOD_KEY)
        )

        first_step = col("first_issue") - (look_back + WARMUP_PERIOD) // QUARTER_HOUR
        steps = self.constants.select(
            *PERIOD_KEY, explode(sequence(first_step, "last_issue")).alias("step")
        )
        step_count = (
            self.constants.agg(F.sum(col("last_issue") - first_step + 1)).first()[0]
            or 0
        )
        parallelism = periods.sparkSession.sparkContext.defaultParallelism
        self._tasks = min(
            max(step_count // STEPS_PER_TASK, parallelism), MAX_PARTITIONS
        )
        outlooks = self._rain.withColumn("step", _step_index("known_at"))
        step_inputs = (
            union_all(steps, readings.withColumn("step", _step_index("slot")), outlooks)
            .repartition(self._tasks, *PERIOD_KEY)
            .groupBy(*PERIOD_KEY, "step")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("main_q", "upstream_q", "height_cm", "known_at")
                )
            )
        )
        grid = shuffle_join(
            step_inputs, self.constants.drop(*_CURVE_COLUMNS), PERIOD_KEY
        )
        flows = self._route(
            grid.where(col("step").between(first_step, col("last_issue")))
        )
        states = _with_bias_correction(
            self._through_curves(flows.withColumn("rain_index", lit(0.0)))
        )
        states = states.select(
            *_STEP_COLUMNS,
            *_INITIAL_STATE_COLUMNS,
            *_ARRIVAL_COLUMN_MAP,
            *_ARRIVAL_COLUMN_MAP.values(),
            *_NOWCAST_COLUMNS,
        )
        # Forecasts read the states only once, so materialize them only when a look-back will reuse them.
        self._states = materialize(states) if look_back else states

    def nowcasts(self) -> DataFrame:
        """Return the model's estimate for each ``slot`` as of that slot."""
        return _select_output_columns(self._states)

    def forecasts(
        self, lead_steps: Sequence[int], every: timedelta = QUARTER_HOUR
    ) -> DataFrame:
        """Return forecasts issued at intervals of ``every``, with one ``slot`` per lead time in ``lead_steps``."""
        stride = every // QUARTER_HOUR

        def build_issue_steps(end_sql: str) -> Column:
            """Build the array of issue steps from the row's step through ``end_sql``."""
            start_sql = (
                f"greatest(first_issue, step + pmod(first_issue - step, {stride}))"
            )
            return expr(
                f"if({start_sql} <= {end_sql}, sequence({start_sql}, least({end_sql}, last_issue), {stride}), NULL)"
            )

        # Explode parcels and future steps within their period's partition. Rows with a null step only hold a parcel.
        end_step_cases = " ".join(
            f"WHEN '{parcel}' THEN {parcel}.due - 1" for parcel in _ARRIVAL_COLUMN_MAP
        )
        issue_rows = (
            self._states.repartition(self._tasks, *PERIOD_KEY)
            .withColumn(
                "part", explode(lit(["start", "arrived", *_ARRIVAL_COLUMN_MAP]))
            )
            .withColumn(
                "issue",
                explode(build_issue_steps(f"CASE part {end_step_cases} ELSE step END")),
            )
            .selectExpr(
                *_ISSUE_KEY,
                *(
                    f"if(part = 'start', {name}, NULL) AS {name}"
                    for name in ("step", *_INITIAL_STATE_COLUMNS)
                ),
                *(
                    f"CASE part WHEN '{parcel}' THEN {parcel} WHEN 'arrived' THEN {arrival} END AS {parcel}"
                    for parcel, arrival in _ARRIVAL_COLUMN_MAP.items()
                ),
            )
        )
        future_step = explode_outer(
            sequence(col("step") + 1, col("step") + max(lead_steps, default=1))
        )
        future_rows = issue_rows.withColumn("step", future_step)
        inflows = with_latest_arrival(
            future_rows,
            _ISSUE_KEY,
            "from_upstream",
            "at_gauge",
            "from_upstream IS NULL",
        )
        outflows = self._with_parcel(
            inflows.withColumnRenamed("from_gauge", "earlier"), lit(False)
        )
        outflows = outflows.select(
            *_ISSUE_KEY,
            "step",
            *_INITIAL_STATE_COLUMNS[-2:],
            coalesce("earlier", "from_gauge").alias("from_gauge"),
        )
        lead_filter = f"step - issue IN ({', '.join(map(str, lead_steps)) or 'NULL'})"
        targets = with_latest_arrival(
            outflows, _ISSUE_KEY, "from_gauge", "at_canal", lead_filter
        )

        targets_with_hour = targets.withColumn(
            "arrival_at", floor_to(interval_start("step", QUARTER_HOUR), HOUR)
        )
        targets_with_rain = shuffle_join(
            targets_with_hour,
            self._rain,
            [*PERIOD_KEY, "known_at", "arrival_at"],
            "left",
        )
        return _select_output_columns(
            self._through_curves(targets_with_rain),
            interval_start("issue", QUARTER_HOUR).alias("issued_at"),
        )

    def _route(self, grid: DataFrame) -> DataFrame:
        """Route the flow from the upstream gauge to the main gauge, and then to the canal.

        ``gauge`` is the main gauge's latest reading, with its ratio to the upstream flow arriving at that time.
        ``horizon`` is the arrival step of the latest measured upstream parcel.
        """
        sections = range(UPSTREAM_GAUGE, layout.MAIN_GAUGE)
        default_hours = lit(UPSTREAM_TRAVEL_H / len(sections))
        law_columns = (f"law{section}" for section in sections)
        hours, clamped_flags = zip(
            *(
                self._hours(law, "upstream_q", coalesce(f"{law}.t10_h", default_hours))
                for law in law_columns
            )
        )
        parcel = struct(
            "step",
            _arrival_step(reduce(add, hours)),
            col("upstream_q").alias("q"),
            reduce(or_, clamped_flags).alias("limited"),
        )
        upstream_flows = grid.withColumn(
            "from_upstream", with_pushdown_barrier(when(col("upstream_q") > 0, parcel))
        )

        def forward_fill(value_sql: str) -> Column:
            return last(expr(value_sql), ignorenulls=True).over(_cumulative_window())

        reading_sql = "named_struct('step', step, 'q', main_q, 'ratio', try_divide(main_q, at_gauge.q))"
        prior_reading = struct(
            _step_index("last_at").alias("step"),
            expr("last_q AS q"),
            expr("flow_ratio AS ratio"),
        )
        fallback_reading = when(_step_index("last_at") < col("step"), prior_reading)
        state = {
            "gauge": coalesce(
                forward_fill(f"if(main_q IS NULL, NULL, {reading_sql})"),
                fallback_reading,
            ),
            "horizon": forward_fill("from_upstream.due"),
            "known_at": forward_fill("known_at"),
        }
        inflows = with_latest_arrival(
            upstream_flows, PERIOD_KEY, "from_upstream", "at_gauge"
        ).withColumns(state)
        # A reading stays valid for one hour, consistent with the flow grid.
        is_fresh = expr(f"step - gauge.step < {_STEPS_PER_HOUR}")
        return with_latest_arrival(
            self._with_parcel(inflows, is_fresh), PERIOD_KEY, "from_gauge", "at_canal"
        )

    def _with_parcel(self, steps: DataFrame, is_measured: Column) -> DataFrame:
        """Add ``from_gauge``, the parcel leaving the main gauge for the canal; null before the gauge's first reading."""
        known_until = expr(
            "if(gauge.ratio IS NULL, gauge.step, greatest(gauge.step, horizon))"
        )
        scaled_flow = clip(
            nanvl(expr("at_gauge.q * gauge.ratio"), lit(None)), -SANE_LIMIT, SANE_LIMIT
        )
        known_flow = when(is_measured, col("gauge.q")).otherwise(
            coalesce(scaled_flow, "gauge.q")
        )
        base_flow = least("base_q", known_flow)
        recession_steps = greatest(col("step") - known_until, lit(0))
        branch = (
            when(is_measured, "gauge")
            .when(recession_steps == 0, "upstream")
            .otherwise("recession")
        )
        hours, is_clamped = self._hours(_MAIN_LAW_COLUMN, "q", lit(CANAL_LAG / HOUR))
        is_clamped |= ~is_measured & expr("at_gauge.limited <=> true")
        metadata = (
            branch.alias("branch"),
            hours.alias("hours"),
            is_clamped.alias("limited"),
        )
        parcel = struct("step", _arrival_step(hours), "q", *metadata)
        flows = steps.withColumn(
            "q",
            base_flow
            + (known_flow - base_flow)
            * recession_factor(recession_steps / _STEPS_PER_HOUR),
        )
        has_reading = expr("gauge IS NOT NULL")
        return flows.withColumn(
            "from_gauge", with_pushdown_barrier(when(has_reading, parcel))
        ).drop("q")

    def _hours(
        self, law_column: str, flow_column: str, nominal_hours: Column
    ) -> tuple[Column, Column]:
        """Return a section's travel time in hours at the given flow, and whether the time or exponent was clamped."""
        raw_exponent = coalesce(f"{law_column}.b", lit(DEFAULT_EXPONENT))
        exponent = clip(raw_exponent, *self._limits.exponent)
        raw_hours = nominal_hours * F.pow(
            greatest(flow_column, lit(TOLERANCE)) / NOMINAL_FLOW, -exponent
        )
        min_hours, max_hours = map(lit, self._limits.section_hours)
        hours = least(greatest(raw_hours, min_hours), max_hours)
        return hours, (hours != raw_hours) | (exponent != raw_exponent)

    def _through_curves(self, steps: DataFrame) -> DataFrame:
        """Convert ``at_canal`` to canal flow and wave height, assuming steady flow until the first parcel arrives."""

        def apply_offset(baseline: Column, offset_column: str, x: str) -> Column:
            return baseline + coalesce(interpolate_per_row(offset_column, x), lit(0.0))

        # Measured flows already include rain, so add it only in the recession branch, capped at the canal's capacity.
        rain_flow = (
            expr(
                "if(at_canal.branch = 'recession', greatest(nanvl(rain_index, 0), 0), 0)"
            )
            * RAIN_GAIN
        )
        flow_column = "estimated_canal_q"
        knots = self._wave_knots
        height = (
            apply_offset(
                interpolate_fixed(knots, flow_column), "wave_bend", flow_column
            )
            if knots
            else interpolate_per_row("wave_bend", flow_column)
        )
        return (
            shuffle_join(
                steps, self.constants.select(*PERIOD_KEY, *_CURVE_COLUMNS), PERIOD_KEY
            )
            .withColumn("at_canal", coalesce("at_canal", "from_gauge"))
            .withColumn(
                "dry_q",
                with_pushdown_barrier(
                    apply_offset(
                        river_to_canal_flow("at_canal.q"), "canal_bend", "at_canal.q"
                    )
                ),
            )
            .withColumn(
                "wet_q",
                col("dry_q")
                + greatest(least(rain_flow, expr("capacity_q - dry_q")), lit(0.0)),
            )
            .withColumn(
                flow_column,
                with_pushdown_barrier(
                    round_half_up(clip("wet_q", 0, self._limits.canal_q), 1)
                ),
            )
            .withColumn("model_cm", with_pushdown_barrier(nanvl(height, lit(0.0))))
            .withColumn("model_cm", clip("model_cm", -SANE_LIMIT, SANE_LIMIT))
            .withColumn(
                "clamped",
                expr(f"(at_canal.limited OR wet_q > {self._limits.canal_q}) <=> true"),
            )
            .drop(*_CURVE_COLUMNS, "dry_q", "wet_q")
        )


def _step_index(time_column: str) -> Column:
    return interval_index(time_column, QUARTER_HOUR)


def _arrival_step(hours: Column) -> Column:
    return (col("step") + rint(hours * _STEPS_PER_HOUR).cast("long")).alias("due")


def _cumulative_window() -> WindowSpec:
    return Window.partitionBy(*PERIOD_KEY).orderBy("step")


def _with_bias_correction(states: DataFrame) -> DataFrame:
    """Add ``correction_cm``: the weighted average of the mean residuals in each non-empty span; 0 if all are empty."""
    residual = clip("height_cm", -SANE_LIMIT, SANE_LIMIT) - col("model_cm")
    running_totals = states.withColumns(
        {
            "total": F.sum(residual).over(_cumulative_window()),
            "n": count(residual).over(_cumulative_window()),
        }
    )
    weighted_means, weights = [], []
    for name, span in BIAS_SPANS.items():
        lag_steps = span // QUARTER_HOUR
        total, n = (
            col(column) - zeroifnull(lag(column, lag_steps).over(_cumulative_window()))
            for column in ("total", "n")
        )
        weighted_means.append(
            when(n > 0, BIAS_WEIGHTS[name] * total / n).otherwise(0.0)
        )
        weights.append(when(n > 0, BIAS_WEIGHTS[name]).otherwise(0.0))
    correction = zeroifnull(
        try_divide(reduce(add, weighted_means), reduce(add, weights))
    )
    return running_totals.withColumn("correction_cm", correction).drop("total", "n")


def _select_output_columns(steps: DataFrame, *extra_columns: Column) -> DataFrame:
    return steps.select(
        *PERIOD_KEY,
        *extra_columns,
        interval_start("step", QUARTER_HOUR).alias("slot"),
        *map(
            expr,
            ("at_canal.branch", "at_canal.q AS river_q", "at_canal.hours AS travel_h"),
        ),
        "estimated_canal_q",
        "model_cm",
        "correction_cm",
        expr(
            "if(model_cm + correction_cm < 0, 0, model_cm + correction_cm) AS forecast_cm"
        ),
        "clamped",
    )
