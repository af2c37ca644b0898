"""Session helpers: a local session for command lines and tests, and the shared
folder that iterative operators use to cut lineage."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(app: str = "sparsegraph", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A single-machine session with adaptive execution and no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder reliable checkpoints go to.

    The cluster names a shared folder in ``spark.checkpoint.dir`` (or has already
    called ``setCheckpointDir``); that folder is always used. Only a local-mode
    session without one gets a fresh folder of its own, because there the local disk
    is the whole cluster. A cluster session without the setting is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running "
                "iterative operators"
            )
        configured = tempfile.mkdtemp(prefix="sparsegraph-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in the shared checkpoint folder.

    The returned copy starts from the stored partitions, so its plan no longer grows
    with the rounds of an iteration and a lost executor never forces earlier rounds
    to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_state(df: DataFrame) -> DataFrame:
    """Write the state of an iteration to a new Parquet folder beside the checkpoints and read it back.

    Unlike a checkpoint, the copy has its real size for Spark's planner, which otherwise
    multiplies its estimates in every round that joins a state with itself.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/state-{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    stored._state_path = path
    return stored


def drop_scratch(df: DataFrame) -> None:
    """Delete the folder of a superseded state that ``store_state`` wrote; leave anything else."""
    path = df.__dict__.pop("_state_path", None)
    if path:
        hpath, fs = _hadoop_path(df.sparkSession, path)
        fs.delete(hpath, True)


def release_scratch(spark: SparkSession) -> None:
    """Let Spark's cleaner delete shuffle files and checkpoints that nothing refers to any more.

    The cleaner acts when the JVM collects garbage, which a long job with little garbage
    may not do before its old shuffle files fill the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a finished Spark output folder (it holds ``_SUCCESS``)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def save_round(state: DataFrame, stage: str | None, k: int) -> DataFrame:
    """Cut the lineage of an iteration's state after round ``k``.

    Without a stage folder this is a scratch folder of its own, which ``drop_scratch`` deletes. With one, the state is
    written to ``stage/round=k`` and read back, so a later run can resume from it.
    """
    if stage is None:
        return store_state(state)
    path = f"{stage.rstrip('/')}/round={k}"
    state.write.mode("overwrite").parquet(path)
    return state.sparkSession.read.parquet(path)


def last_saved_round(spark: SparkSession, stage: str, most: int | None = None) -> tuple[int, DataFrame | None]:
    """The highest round (up to ``most``) with a complete saved state under ``stage``, and that state."""
    rounds = sorted(
        int(name.split("=", 1)[1]) for name in list_folders(spark, stage) if name.startswith("round=")
    )
    for k in reversed([r for r in rounds if most is None or r <= most]):
        path = f"{stage.rstrip('/')}/round={k}"
        if is_complete(spark, path):
            return k, spark.read.parquet(path)
    return 0, None


def claim_stage(stage: str, *inputs: DataFrame) -> None:
    """Tie a stage folder to the rows it is made from, or check that it was made from the same ones.

    A digest of the rows, whatever their order, is kept beside the stage. Raises ``ValueError`` if the stage holds
    work on other rows, so a rerun never goes on from results that do not belong to its input.
    """
    spark, place = inputs[0].sparkSession, stage.rstrip("/") + "_input"
    sums = [rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first() for rows in inputs]
    digest = " ".join(f"{n}:{total or 0}" for n, total in sums)
    if is_complete(spark, place):
        if [r["value"] for r in spark.read.text(place).collect()] != [digest]:
            raise ValueError(f"{stage} was made from other input; choose another folder")
    elif path_exists(spark, stage):
        raise ValueError(f"nothing says what input {stage} was made from; choose another folder")
    else:
        spark.createDataFrame([(digest,)], "value string").write.mode("overwrite").text(place)
