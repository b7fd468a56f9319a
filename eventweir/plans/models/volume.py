"""Forecast message volume for consumer capacity planning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.clock import HOUR, interval_index
from eventweir.operators.records import filter_topics
from eventweir.sources.tables import InputTables, Table
from eventweir.topics import SESSION_TOPICS

HOURS_PER_WEEK = 7 * 24
# Length of the training window. This bounds the counts collected to the driver, however long the log is.
LOOKBACK_WEEKS = 8

_FORECAST = Table(
    "forecast", "topic string, hour_start timestamp, actual bigint, forecast double"
)
# Weight of each week in the trend fit, relative to the following week.
_DECAY_FACTOR = 0.5
# Hourly counts are clipped at this percentile within each week.
_CLIP_PERCENTILE = 95
# Lower bound on a declining trend, as a fraction of the mean level.
_LEVEL_FLOOR = 0.25


def forecast_topic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's hourly volume for the log's last seven days from the preceding history.

    Backtests a seasonal trend model and a seasonal naive baseline (repeating the previous week) on the last
    week of history, and uses the better one. The `actual` counts are returned alongside the forecast.
    """
    log = InputTables(spark, data_dir).log()
    hour = interval_index("broker_ts", HOUR)
    first_hour, last_hour = log.agg(F.min(hour), F.max(hour)).first()
    if last_hour is None:
        return _FORECAST.empty(spark)
    end = last_hour - last_hour % 24 + 24
    forecast_start = end - HOURS_PER_WEEK
    start = min(
        max(first_hour, forecast_start - LOOKBACK_WEEKS * HOURS_PER_WEEK),
        forecast_start,
    )

    counts = {topic.name: np.zeros(end - start, np.int64) for topic in SESSION_TOPICS}
    for topic, epoch_hour, count in (
        filter_topics(log).where(hour >= start).groupBy("topic", hour).count().collect()
    ):
        counts[topic][epoch_hour - start] = count
    hours = pa.array(np.arange(forecast_start, end) * HOUR, pa.timestamp("us", "UTC"))
    forecasts = [
        [
            [topic] * HOURS_PER_WEEK,
            hours,
            series[-HOURS_PER_WEEK:],
            forecast_week(series[:-HOURS_PER_WEEK], forecast_start),
        ]
        for topic, series in counts.items()
    ]
    return spark.createDataFrame(
        pa.concat_tables(
            pa.table(forecast, _FORECAST.columns) for forecast in forecasts
        )
    )


def forecast_week(history: np.ndarray, forecast_start: int) -> np.ndarray:
    """Forecast one week from `forecast_start` (hours since the Unix epoch), given the preceding hourly counts."""
    history = _trim_leading_idle_period(history.astype(float))
    if len(history) < HOURS_PER_WEEK:
        return _seasonal_forecast(history, forecast_start)
    train = history[:-HOURS_PER_WEEK]
    last_week = history[-HOURS_PER_WEEK:]
    if len(train) < HOURS_PER_WEEK:
        return last_week
    backtests = (
        _seasonal_forecast(train, forecast_start - HOURS_PER_WEEK),
        train[-HOURS_PER_WEEK:],
    )
    model_error, baseline_error = (
        np.abs(forecast - last_week).sum() for forecast in backtests
    )
    return (
        _seasonal_forecast(history, forecast_start)
        if model_error < baseline_error
        else last_week
    )


def _trim_leading_idle_period(history: np.ndarray) -> np.ndarray:
    """Trim the leading idle period caused by an early outlier row.

    The result starts with the first 24-hour window that has at least half the recent median of active hours.
    """
    if not history.any():
        return history
    active_hours = np.convolve(history > 0, np.ones(24))[23:]
    return history[
        np.argmax(
            (history > 0)
            & (active_hours >= np.median(active_hours[-HOURS_PER_WEEK:]) / 2)
        ) :
    ]


def _seasonal_forecast(history: np.ndarray, forecast_start: int) -> np.ndarray:
    """Forecast one week as the trend level times the median seasonal ratio for each weekday or weekend hour."""
    if not history.any():
        return np.zeros(HOURS_PER_WEEK)
    hour_offsets = np.arange(-len(history), HOURS_PER_WEEK)
    day, hour = np.divmod(forecast_start + hour_offsets, 24)
    seasons = hour + 24 * ~np.is_busday(day.astype("datetime64[D]"))
    level = _fit_trend_level(history, hour_offsets)
    ratios = history / level[: len(history)]
    history_seasons = seasons[: len(history)]
    factors = {
        season: np.median(ratios[history_seasons == season])
        for season in set(history_seasons)
    }
    return level[len(history) :] * [
        factors.get(season, np.median(ratios)) for season in seasons[len(history) :]
    ]


def _fit_trend_level(history: np.ndarray, hour_offsets: np.ndarray) -> np.ndarray:
    """Fit a linear trend to the means of complete weeks, clipping peak hours so a stuck client cannot skew it."""
    weeks = history[len(history) % HOURS_PER_WEEK :].reshape(-1, HOURS_PER_WEEK)
    if len(weeks) < 2:
        return np.ones(len(hour_offsets))
    means = np.minimum(
        weeks, np.percentile(weeks, _CLIP_PERCENTILE, axis=1, keepdims=True)
    ).mean(axis=1)
    weeks_ago = np.arange(len(weeks))[::-1]
    trend = np.polyfit(
        -(weeks_ago + 0.5) * HOURS_PER_WEEK,
        means,
        1,
        w=np.sqrt(_DECAY_FACTOR**weeks_ago),
    )
    return np.maximum(np.polyval(trend, hour_offsets), _LEVEL_FLOOR * means.mean() or 1)
