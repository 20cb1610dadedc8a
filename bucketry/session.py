"""Session settings and the shared work folder.

All event times are handled as UTC instants. Rendering timestamps as text
depends on the session time zone, so the jobs pin it to UTC.

Tables the jobs write (typed events, quarantine, state) go under the folder
the cluster names in ``spark.checkpoint.dir``, which must be shared storage
on a cluster. Only a local session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (timestamps are rendered in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which
    is also registered as the context's checkpoint directory. A cluster
    session without it is refused, because a machine-local folder would not
    survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running the jobs")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOT:
        path = tempfile.mkdtemp(prefix="bucketry-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_ROOT[app] = path
    return _LOCAL_ROOT[app]


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/bucketry/{name}-{uuid.uuid4().hex[:12]}"


def session_for_small_steps(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` in which expressions are interpreted, plans stay as they are and shuffles have one partition.

    For steps of a few thousand rows, each of which would otherwise spend more time
    on compiling its expressions and on planning again than on its rows.
    """
    small = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if small.conf.isModifiable(name) or not name.startswith("spark."):  # such as access to a file system
            small.conf.set(name, value)
    small.conf.set("spark.sql.codegen.wholeStage", "false")
    small.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    small.conf.set("spark.sql.adaptive.enabled", "false")
    small.conf.set("spark.sql.shuffle.partitions", "1")
    return small


def side_by_side(*jobs: Callable) -> list:
    """Run functions that start Spark jobs at the same time, and return what they do; small jobs leave most cores idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [begun.result() for begun in [pool.submit(inheritable_thread_target(job)) for job in jobs]]
