"""Folders of stored state that belong to the files they were made from."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def source_files(spark: SparkSession, source_dir: str, *tables: str) -> set[str]:
    """Path, size and time of every file of the tables, single files and folders alike."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = set()
    for table in tables:
        pattern = path(f"{source_dir.rstrip('/')}/{table}*.parquet")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for match in fs.globStatus(pattern) or []:
            files = fs.listFiles(match.getPath(), True)
            while files.hasNext():
                file = files.next()
                if not file.getPath().getName().startswith(("_", ".")):
                    found.add(f"{file.getPath()}|{file.getLen()}|{file.getModificationTime()}")
    return found


def digest(*parts: object) -> str:
    """A short name for texts, parameters and sets of files."""
    texts = ["\n".join(sorted(p)) if isinstance(p, set) else str(p) for p in parts]
    return hashlib.sha1("|".join(texts).encode()).hexdigest()[:16]


def state_folder(spark: SparkSession, base: str, files: set[str]) -> str:
    """The folder under ``base`` whose state was made from some of ``files`` and nothing else.

    New files continue that state. Once a file it was made from has changed
    or gone, the state no longer holds and a new folder begins.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath().toString() for s in fs.listStatus(path(base))] if fs.exists(path(base)) else []
    folder, known = f"{base}/{digest(files)}", set()
    for other in folders:
        seen = {r[0] for r in spark.read.text(f"{other}/files").collect()} if fs.exists(path(f"{other}/files")) else None
        if seen is not None and known < seen <= files:
            folder, known = other, seen
    if new := sorted(files - known):
        spark.createDataFrame([(f,) for f in new], "file string").coalesce(1).write.mode("append").text(f"{folder}/files")
    return folder
