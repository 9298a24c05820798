"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings: CP932 is only reachable through Java's legacy charset
# names, and a per-file verdict needs undecodable bytes replaced (then detected
# as U+FFFD) rather than failing the whole job. Wall-clock timestamps are
# timestamp_ntz, and the session zone is pinned so no conversion can creep in.
RUNTIME_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators need; safe to call repeatedly."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "loadcurve", **conf: str) -> SparkSession:
    """Create a session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
    )
    for key, value in {**RUNTIME_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only for local runs.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is used
    as given. Only a local session without one gets its own fresh folder; a
    cluster session without it is refused, since a machine-local folder is not
    shared between executors.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return sc.getCheckpointDir() or base
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadcurve-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    return f"{checkpoint_base(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table to the shared checkpoint folder and read it back.

    Unlike a checkpoint, a table has a size that Spark knows before it plans a
    join: a short list of keys is then sent to every executor, and the large
    side isn't shuffled. A long list is joined by a shuffle.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from that copy.

    Used where one parsed batch feeds several branches of a plan: the
    parsing runs once, and the lineage is cut so a lost executor recomputes
    from the checkpoint rather than from the raw files.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)
