"""Shared plumbing for the named jobs: table access, the city index, work folders.

Jobs that write (reports, ingested tables, streaming sinks and checkpoints)
write under the shared folder the cluster configures as
``spark.checkpoint.dir``, read from the session. On a cluster it must be set;
only a local-mode session may fall back to a scratch folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.operators.nearest import DEFAULT_CELL_DEG, CityIndex
from geopulse.sources import tables

_INDEX_LOCK = threading.Lock()
_INDEXES: dict[tuple, CityIndex] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints (``spark.checkpoint.dir``).

    On a cluster the setting must be present. A local-mode session without it
    (a laptop or a test run) gets a scratch folder of its own, recorded in the
    session so later jobs share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder for their output"
        )
    root = tempfile.mkdtemp(prefix="geopulse-work-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared work root."""
    return os.path.join(work_root(spark), "geopulse", job, uuid.uuid4().hex)


def checkpoint(frame: DataFrame) -> DataFrame:
    """``frame``, computed and stored in the shared checkpoint folder, so a lost executor doesn't repeat it."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(frame.sparkSession))
    return frame.checkpoint()


def city_index(spark: SparkSession, folder: str, cell_deg: float = DEFAULT_CELL_DEG, slack_km: float = 0.0) -> CityIndex:
    """The persisted candidate index of the gazetteer in ``folder`` (built once per application and gazetteer content)."""
    content = tables.cities(spark, folder).agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    key = (spark.sparkContext.applicationId, *content, float(cell_deg), float(slack_km))
    with _INDEX_LOCK:
        idx = _INDEXES.get(key)
        if idx is None:
            idx = CityIndex(tables.cities(spark, folder), cell_deg=cell_deg, slack_km=slack_km).persist()
            _INDEXES[key] = idx
        return idx


def checkins_with_city(spark: SparkSession, folder: str, checkins: DataFrame | None = None) -> DataFrame:
    """Check-ins of ``folder`` (or the given rows) with their exact nearest city."""
    rows = checkins if checkins is not None else tables.checkins(spark, folder)
    return city_index(spark, folder).assign(rows)
