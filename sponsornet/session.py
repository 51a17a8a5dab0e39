"""Session helpers: the shared folder for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints.

    Read from the running context or from ``spark.checkpoint.dir``. In local
    mode, when neither is set, a fresh folder is created for this session;
    on a cluster an unset folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job")
        configured = tempfile.mkdtemp(prefix="sponsornet-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one job's state."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Iterative operators call this after each round so that plans stay short
    and a lost executor costs one round, not the whole loop.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_counted(df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning the row count and extra aggregate metrics.

    The metrics are observed while the checkpoint is written, so they cost
    no extra job. ``metrics`` maps names to aggregate columns; the row count
    is under ``"rows"``. If a stage is re-run after an executor loss the
    figures can only come out too high, never too low; callers use them only
    where that costs an extra round or a shuffle instead of a broadcast.
    """
    checkpoint_dir(df.sparkSession)
    obs = Observation()
    exprs = [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in metrics.items()]
    out = df.observe(obs, *exprs).checkpoint(eager=True)
    return out, obs.get
