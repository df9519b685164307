"""Distinct readings: the input of the per-plug sequence scans.

A plug's distinct readings are ordered by ts, then plug_status (NULL first),
then station_id; the scans themselves live in :mod:`plugscope.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plugscope import schemas


def distinct_readings(plug: DataFrame) -> DataFrame:
    """Exact repeated readings counted once (all seven columns compared)."""
    return plug.select(*schemas.PLUG_COLUMNS).distinct()
