"""Session defaults, the reporting cut-off and shared storage locations."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The raw data covers 2023-01-01 to 2025-01-01; reports are cut at its end unless told otherwise.
DEFAULT_AS_OF = "2025-01-01 00:00:00"


def build_session(app_name: str = "freguesia", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: UTC, AQE with skew handling, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", settings["spark.sql.session.timeZone"])
    return spark


def as_of_text(as_of: str | _dt.datetime | None) -> str:
    """Normalise a cut-off to 'YYYY-MM-DD HH:MM:SS[.ffffff]'; None means the current UTC time."""
    if as_of is None:
        as_of = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(as_of, _dt.datetime):
        return as_of.isoformat(sep=" ")
    return str(as_of)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). Only a local session
    without one gets a fresh temporary folder; a cluster session without one is an error,
    because lineage cuts must survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="freguesia-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint folder, for one run's state and outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Frames made within this block leave no shuffle files once an action on them has ended.

    Otherwise the files stay until the driver happens to collect garbage, so a job of many steps holds the shuffles of
    all of them on disk. Frames that are returned should be made after the block: a second action on the same frame
    would have to repeat its shuffles.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def warehouse_folder(spark: SparkSession, label: str) -> str:
    """A folder under the session's table warehouse, for durable artefacts such as models."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{label}"
