"""Where jobs keep their tables, checkpoints and side outputs.

Jobs write under the shared folder the session names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files. Each run takes a fresh sub-folder and a
fresh catalog database; nothing that another run made is touched.
"""

from __future__ import annotations

import contextlib
import re
import threading
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.RLock()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A run's own folder and catalog database."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """Create a fresh folder and database for one run of ``job``."""
    run = uuid.uuid4().hex[:12]
    safe = re.sub(r"[^a-z0-9_]", "_", job.lower())
    root = f"{shared_root(spark)}/statefold/{safe}-{run}"
    database = f"statefold_{safe}_{run}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/db'")
    return Workspace(root=root, database=database)


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore the caller's values.

    Threads share a session's settings, so one thread at a time runs such a block.
    """
    with _SETTINGS_LOCK:
        saved = {k: spark.conf.get(k, None) for k in settings}
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            yield
        finally:
            for k, v in saved.items():
                if v is None:
                    spark.conf.unset(k)
                else:
                    spark.conf.set(k, v)
