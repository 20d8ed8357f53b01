"""A folder of table versions with commit-on-success semantics.

Each write goes to a new numbered subfolder (``v00000001``, ``v00000002``...).
Spark's file committer writes ``_SUCCESS`` only after every task's output is
committed, so the current version is the highest-numbered subfolder that has
``_SUCCESS``.  A job stopped midway leaves an uncommitted subfolder that
readers never see; the table stays as it was, and the next write simply takes
the next number.  Nothing is deleted, so the folder also keeps the history of
the table.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION = re.compile(r"^v(\d{8})(-[a-z]+)?$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool, str]]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            found.append((int(m.group(1)), bool(done), status.getPath().getName()))
    return sorted(found)


def committed_versions(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """(path, folder name) of every committed version, oldest first."""
    return [(f"{root.rstrip('/')}/{name}", name) for _, done, name in _versions(spark, root) if done]


def current_version_path(spark: SparkSession, root: str) -> str | None:
    committed = committed_versions(spark, root)
    return committed[-1][0] if committed else None


def next_version_path(spark: SparkSession, root: str) -> str:
    taken = [v for v, _, _ in _versions(spark, root)]
    return f"{root.rstrip('/')}/v{(max(taken) + 1 if taken else 1):08d}"
