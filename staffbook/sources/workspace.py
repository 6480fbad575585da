"""Where jobs write their tables.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or a folder the caller passes). The same folder holds
reliable checkpoints, which is where long lineages are cut. Only on a local
master, and only when nothing is configured, a fresh private folder is made.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session; also makes sure reliable checkpoints can be taken.

    Spark checkpoints into a per-application subfolder of this folder, while job
    outputs live directly under it, so that a restarted application finds them.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc._jsc.sc().getCheckpointDir()
    if configured:
        if not current.isDefined():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current.isDefined():
        return posixpath.dirname(str(current.get()).rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="staffbook-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def job_dir(spark: SparkSession, source: str, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job over one data set.

    ``<out_dir>/<job>`` when the caller names a folder, else
    ``<shared>/staffbook/<data-set tag>/<job>``, the tag being a hash of the
    source folder so that jobs over different data sets never share outputs.
    """
    if out_dir is not None:
        return posixpath.join(out_dir, job)
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return posixpath.join(shared_dir(spark), "staffbook", tag, job)


def run_id() -> str:
    """A fresh name for one run's snapshot folder."""
    return uuid.uuid4().hex[:12]
