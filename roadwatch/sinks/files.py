"""Small file-system helpers on the Hadoop FileSystem of the session (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    _, fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def part_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files Spark wrote into ``folder`` (its ``part-*`` files), sorted."""
    _, fs, hpath = _jvm_path(spark, folder)
    names = [status.getPath().toString() for status in fs.listStatus(hpath)]
    return sorted(n for n in names if n.rsplit("/", 1)[-1].startswith("part-"))


def move_replacing(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst``, atomically replacing an existing ``dst`` file."""
    jvm, _, src_path = _jvm_path(spark, src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    ctx.rename(src_path, dst_path, options)
    # A checksummed local file system renames the hidden checksum file along with
    # the data; that sidecar belongs to the file just written, not to the folder.
    sidecar = jvm.org.apache.hadoop.fs.Path(dst_path.getParent(), f".{dst_path.getName()}.crc")
    fs = sidecar.getFileSystem(conf)
    if fs.exists(sidecar):
        fs.delete(sidecar, False)


def create_empty(spark: SparkSession, path: str) -> None:
    _, fs, hpath = _jvm_path(spark, path)
    fs.create(hpath, True).close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    _, fs, hpath = _jvm_path(spark, folder)
    fs.delete(hpath, True)
