"""Where jobs keep the tables they write for themselves: landed logs, stream state and outputs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the SQL warehouse folder.

    Both settings name storage that every executor can reach and that stays
    the same from session to session, so that a restarted job finds its tables.
    """
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def shared_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, so that a rerun resumes where it stopped."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_base(spark)}/bidtrail/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` materialised in the cluster's shared checkpoint folder, so lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{shared_base(df.sparkSession)}/checkpoints")
    return df.checkpoint()
