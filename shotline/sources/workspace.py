"""Shared scratch space for checkpoints and job tables.

Jobs write intermediate tables and stream checkpoints below the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster. Only a local session without that setting gets a fresh temporary
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        root = _LOCAL_FALLBACK.get("root")
        if root is None:
            root = tempfile.mkdtemp(prefix="shotline-")
            _LOCAL_FALLBACK["root"] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` a reliable folder when none is set yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job."""
    return os.path.join(checkpoint_root(spark), "shotline", f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later passes re-read it instead of recomputing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the running application.

    Steps that run Python on the executors (Arrow batches and groups) import
    ``shotline`` there. The package is zipped once per application into the
    shared scratch folder and added with ``addPyFile``; installing the package
    on the executors or passing ``--py-files`` makes this a no-op.
    """
    import zipfile

    import shotline

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(shotline.__file__))
    folder = new_folder(spark, "package")
    local = folder
    if "://" in folder and not folder.startswith("file:"):
        local = tempfile.mkdtemp(prefix="shotline-pkg-")
    local = local.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, "shotline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("shotline", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
