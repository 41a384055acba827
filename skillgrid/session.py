"""Session helpers: shared working folders and JSON semantics."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    On a cluster ``spark.checkpoint.dir`` points at shared storage and is used
    as is.  Only when it is unset (a local session, a test) is a private folder
    created and registered, so later calls in the same session agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder: jobs write intermediate tables there"
            )
        root = tempfile.mkdtemp(prefix="skillgrid-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job (not created yet)."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def use_last_duplicate_key(spark: SparkSession) -> None:
    """Parse JSON objects with a repeated key by keeping the last value, like most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def materialize(df, purpose: str):
    """Write ``df`` as Parquet below the checkpoint root and return it read back.

    Cuts the lineage of expensive intermediate results (normalisation runs
    Python) so they are computed once, and survives the loss of executors,
    unlike caching.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
