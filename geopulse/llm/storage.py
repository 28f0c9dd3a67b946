"""Cutting the lineage of intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geopulse.plans.context import work_root


def checkpoint(frame: DataFrame) -> DataFrame:
    """`frame`, computed and stored in the shared checkpoint folder, so a lost executor doesn't repeat it."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(frame.sparkSession))
    return frame.checkpoint()
