"""Session helpers: the shared checkpoint folder and lineage cuts.

Jobs that iterate (link following, ordinal numbering, archive merges) cut
their lineage with ``DataFrame.checkpoint``, which writes to the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared by all
executors (HDFS, S3, ...), never a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    Reads ``spark.checkpoint.dir``; raises when the cluster names none, since
    a job cannot pick a shared folder by itself.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set: name a folder shared by all executors "
            "for checkpoints and intermediate tables"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's own intermediate or published files, inside the
    shared checkpoint folder."""
    base = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "seasonkit", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint), so later
    uses read the stored result and a lost executor does not recompute the
    whole chain."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
