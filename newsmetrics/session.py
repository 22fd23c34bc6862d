"""Where jobs keep shared state: checkpoints, stream progress and stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stream checkpoints and lineage cuts must live on storage every executor
    and the driver can reach, so this never falls back to a local folder.
    """
    try:
        value = spark.conf.get(CHECKPOINT_CONF, None)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster")
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, named for its purpose."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_NAMESPACE_ROOTS: dict[str, str] = {}


def namespace_root(spark: SparkSession) -> str:
    """One fresh folder per application for namespaces this library creates.

    A session catalog kept in memory forgets table names when the
    application ends while their files stay behind; giving each
    application's new namespaces their own folder keeps a later run from
    colliding with those files.  The folder lies in the warehouse, so cleaning
    up checkpoints never touches stored tables.  Namespaces that already exist
    keep their own location.
    """
    app = spark.sparkContext.applicationId
    if app not in _NAMESPACE_ROOTS:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        _NAMESPACE_ROOTS[app] = f"{warehouse}/catalog-{uuid.uuid4().hex[:12]}"
    return _NAMESPACE_ROOTS[app]
