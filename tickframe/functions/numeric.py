"""Numeric guards shared by the indicator and metric operators."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so counts and NULL checks treat both alike."""
    return F.when(~F.isnan(c), c)


def present(c: Column) -> Column:
    """Neither NULL nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def full_frame(agg, c: Column, window: WindowSpec, rows: int) -> Column:
    """``agg(c)`` over the last ``rows`` rows of ``window``, NULL unless all of them hold a value.

    Spark aggregates a partial frame at the start of a series; a trailing
    rolling statistic is only defined once the frame is full.
    """
    frame = window.rowsBetween(1 - rows, 0)
    return F.when(F.count(c).over(frame) == rows, agg(c).over(frame))


def min_max_scale(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); a zero range counts as 1, so a constant scales to 0."""
    span = hi - lo
    return (x - lo) / F.when(span == 0, F.lit(1.0)).otherwise(span)


def min_max_unscale(z: Column, lo: Column, hi: Column) -> Column:
    """Inverse of :func:`min_max_scale`, without clipping."""
    span = hi - lo
    return z * F.when(span == 0, F.lit(1.0)).otherwise(span) + lo
