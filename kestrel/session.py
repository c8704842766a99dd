"""Where jobs keep the tables they write.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, created once and registered as its checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="kestrel-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name for one run's tables; nothing is ever reused or removed."""
    return f"{shared_root(spark)}/kestrel/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def rename_once(spark: SparkSession, source: str, target: str) -> bool:
    """Give a file a new path; false, and nothing changed, if ``target`` exists already.

    The file system's rename must refuse an existing target in one step, as HDFS does.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    no_overwriting = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.getFileSystem(conf).getUri(), conf).rename(old, new, no_overwriting)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with ``text``, whole at once; false if ``path`` exists already."""
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.draft")
    out = draft.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    return rename_once(spark, draft.toString(), path)


def write_all(writes: dict[str, "object"], max_workers: int = 8) -> None:
    """Run independent DataFrame writes as concurrent Spark jobs.

    ``writes`` maps a label to a zero-argument callable performing one write.
    Small per-date tables each use only a few tasks, so running them side by
    side keeps the cluster busy instead of paying job latency one at a time.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not writes:
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(writes))) as pool:
        futures = [pool.submit(fn) for fn in writes.values()]
        for f in futures:
            f.result()


def new_run_id() -> str:
    return "r" + uuid.uuid4().hex[:12]
