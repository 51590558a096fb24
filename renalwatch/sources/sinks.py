"""Lasting tables: versioned Parquet folders published whole.

Each write goes to a fresh folder ``<root>/<name>/as_of=<date>/run=<id>``.
Spark's file committer moves the files into place and marks the folder with
``_SUCCESS`` only when the job commits, so a folder without the marker is an
interrupted write and is never read. Readers take the newest committed run,
so they see the old version or the new one, never a mix, and a rerun after a
stop simply writes another complete run.

Each table also has a lasting name in the session's catalog: a view of its
newest run, replaced in one step once that run is complete. Any later session
of that catalog reads the table by this name. Earlier runs are left in place
for audit and rollback; retention is the owner's choice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN = re.compile(r"^run=(\d{8}T\d{6}\d{6}-[0-9a-f]{8})$")


def new_run_id() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def version_path(root: str, name: str, as_of: dt.date, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/as_of={as_of.isoformat()}/run={run_id}"


def write_version(df: DataFrame, root: str, name: str, as_of: dt.date, run_id: str) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns its folder."""
    path = version_path(root, name, as_of, run_id)
    df.write.mode("overwrite").parquet(path)
    return path


def committed_runs(spark: SparkSession, root: str, name: str, as_of: dt.date) -> list[str]:
    """Committed run folders of ``name`` for ``as_of``, oldest first."""
    fs, base, jvm = _fs(spark, f"{root.rstrip('/')}/{name}/as_of={as_of.isoformat()}")
    if not fs.exists(base):
        return []
    runs = []
    for st in fs.listStatus(base):
        leaf = st.getPath().getName()
        if st.isDirectory() and _RUN.match(leaf) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            runs.append(st.getPath().toString())
    return sorted(runs, key=lambda s: s.rsplit("/", 1)[1])


def read_latest(spark: SparkSession, root: str, name: str, as_of: dt.date) -> DataFrame:
    """The newest committed version of table ``name`` for ``as_of``."""
    runs = committed_runs(spark, root, name, as_of)
    if not runs:
        raise FileNotFoundError(f"no committed version of {name} for as_of {as_of}")
    return spark.read.parquet(runs[-1])


def publish(df: DataFrame, root: str, name: str, as_of: dt.date, run_id: str) -> tuple[DataFrame, int]:
    """Write a new version of ``name``, let the catalog name show it, and return
    the re-read table with its row count.

    Reading the written files back cuts the lineage: later relations built on
    the returned frame start from the table, not from the sources.
    """
    path = write_version(df, root, name, as_of, run_id)
    spark = df.sparkSession
    spark.sql(
        f"CREATE OR REPLACE VIEW `{name}` TBLPROPERTIES ('as_of' = '{as_of.isoformat()}') AS SELECT * FROM parquet.`{path}`"
    )
    table = spark.read.schema(df.schema).parquet(path)
    return table, table.count()
