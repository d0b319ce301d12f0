"""Where jobs keep what they write, and the few file-system calls they need.

Every job that writes files or tables takes a fresh folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), so concurrent or repeated runs never
collide and a lost executor never leaves a half-written target in another run's way.
File-system calls go through Hadoop's ``FileSystem`` so that ``file:``, ``hdfs:`` and
object-store URIs behave alike.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


#: Folders handed out by ``run_folder`` in this process.
_run_folders: list[str] = []


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting, a fresh folder is created and registered
    as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="landfall-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str = "run") -> str:
    """A new, unique folder for one run of one job."""
    folder = f"{shared_root(spark)}/landfall/{label}-{uuid.uuid4().hex[:12]}"
    _run_folders.append(folder)
    return folder


def remove_run_folders(spark: SparkSession) -> int:
    """Deletes the run folders that this process has made and says how many there were.
    Call it once the results read from them are no longer needed; tables that jobs wrote
    there go too."""
    removed = 0
    while _run_folders:
        fs, p = _fs(spark, _run_folders.pop())
        removed += bool(fs.delete(p, True))
    return removed


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under a folder, from one listing call."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data parts in a written folder, ignoring markers and checksums."""
    return [n for n in list_names(spark, path)
            if not n.startswith(("_", ".")) and not n.endswith(".crc")]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename where the file system provides one (HDFS, local). ``dst`` must not
    exist; its parent folder is created when missing."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    # Create the parent first: some file systems fall back to copy-and-delete (neither
    # atomic nor keeping the file's time) when the parent of the target is missing.
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, False).close()


def modification_stamp(spark: SparkSession, path: str) -> str:
    """A string that changes when a file, or any file at any depth of a folder, changes."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        s = files.next()
        found.append(f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def unique_name(prefix: str) -> str:
    return f"{prefix}{uuid.uuid4().hex[:10]}"
