"""Forecast how popular each label will be in the coming months.

A label's share of its type's rows is fitted by a line and yearly waves, with
penalties that keep short histories from being taken for strong trends. All
labels of a type have the same months, so a forecast is the same weighted sum of
past shares for each of them: the weights are worked out once per type, and the
fits themselves are one join and one grouped sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 12
WAVES = 4
TREND_PENALTY = 10.0
WAVE_PENALTY = 0.1


def _months(text: list[str]) -> np.ndarray:
    """Months 'yyyy-MM' as numbers that go up by one each month."""
    return np.array([int(month[:4]) * 12 + int(month[5:7]) - 1 for month in text])


def forecast_weights(past: np.ndarray, ahead: int = MONTHS_AHEAD) -> tuple[np.ndarray, np.ndarray]:
    """The months after ``past`` (ascending month numbers), and each one's weight for the value of every past month."""
    future = past[-1] + 1 + np.arange(ahead)

    def design(months: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * (months % 12 + 1) / 12
        waves = [f(k * angle) for k in range(1, WAVES + 1) for f in (np.cos, np.sin)]
        return np.column_stack([np.ones(len(months)), (months - past[0]) / 12, *waves])

    x = design(past)
    penalty = np.diag([0.0, TREND_PENALTY] + [WAVE_PENALTY] * (2 * WAVES))
    return future, design(future) @ np.linalg.solve(x.T @ x + penalty, x.T)


def label_popularity_forecast(grid: DataFrame, ahead: int = MONTHS_AHEAD) -> DataFrame:
    """(TYPE, LABEL_NAME, month_year, forecast, year_ago) for the ``ahead`` months after each type's last.

    ``grid`` holds zero-filled monthly counts (TYPE, month_year, LABEL_NAME, n).
    forecast is the label's expected share of the type's rows, within 0 and 1;
    year_ago is its share twelve months earlier, null if that month is not in
    the grid.
    """
    totals = grid.groupBy("TYPE", "month_year").agg(F.sum("n").alias("total"))
    shares = grid.join(totals, ["TYPE", "month_year"]).select("TYPE", "month_year", "LABEL_NAME", (F.col("n") / F.col("total")).alias("portion"))
    months = totals.groupBy("TYPE").agg(F.array_sort(F.collect_set("month_year")).alias("months"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, past in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                future, weights = forecast_weights(_months(past), ahead)
                rows = [(kind, month, f"{m // 12:04d}-{m % 12 + 1:02d}", f"{m // 12 - 1:04d}-{m % 12 + 1:02d}" == month, w) for m, row in zip(future.tolist(), weights.tolist()) for month, w in zip(past, row)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["TYPE", "month_year", "target", "year_before", "weight"])

    weights = months.select("TYPE", "months").mapInArrow(weigh, "TYPE string, month_year string, target string, year_before boolean, weight double")
    found = shares.join(weights, ["TYPE", "month_year"]).groupBy("TYPE", "LABEL_NAME", F.col("target").alias("month_year")).agg(
        F.least(F.greatest(F.sum(F.col("weight") * F.col("portion")), F.lit(0.0)), F.lit(1.0)).alias("forecast"),
        F.max(F.when(F.col("year_before"), F.col("portion"))).alias("year_ago"),
    )
    return found
