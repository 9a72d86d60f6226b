"""A versioned table store on any Hadoop file system.

Each publish writes a complete new version under
``{root}/{table}/cf_version={version}``; Spark's commit leaves a ``_SUCCESS`` marker
once every task has committed, and readers only ever pick the newest
version that carries it.  Replacing a table therefore never exposes a
half-written table and never deletes anything: a failed or concurrent
write is simply not visible.  Old versions stay until an operator's
retention job removes them.

Partitioned tables keep versions per partition: a publish writes only the
partitions present in its DataFrame, and a reader takes, for each
partition, the newest version holding it.  Rewriting one month therefore
replaces only that month.

Rows can also be appended: such a version holds the new rows and the names of
the folders with all earlier ones.  A batch is appended once, however often
it is sent.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import warehouse_dir

VERSION_KEY = "cf_version"
SUCCESS = "_SUCCESS"
RELEASED = "_RELEASED"
SOURCE = "_SOURCE"
EARLIER = "_EARLIER"
BATCH = "_BATCH"


def _source_marker(source: str) -> str:
    """Marker file whose name records the inputs a version was built from."""
    import hashlib
    return f"{SOURCE}_{hashlib.sha1(source.encode('utf-8')).hexdigest()}"


def _batch_marker(batch: str) -> str:
    """Marker file whose name records the batch that a version added."""
    import hashlib
    return f"{BATCH}_{hashlib.sha1(batch.encode('utf-8')).hexdigest()}"


def _new_version() -> str:
    # Sortable by creation time; the random suffix keeps concurrent writers apart.
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


class TableStore:
    """Publish and read versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark) + "/civicflow").rstrip("/")

    # -- file system helpers (metadata only, run on the driver)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())

    def _committed(self, path: str) -> bool:
        fs, hpath = self._fs(path + "/" + SUCCESS)
        return bool(fs.exists(hpath))

    def _mark(self, path: str, text: str = "") -> None:
        fs, marker = self._fs(path)
        out = fs.create(marker, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def folders(self, path: str) -> list[str]:
        """The folders that hold a version's rows: its own and those it was appended to."""
        fs, marker = self._fs(f"{path}/{EARLIER}")
        if not fs.exists(marker):
            return [path]
        stream = fs.open(marker)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return [*filter(None, text.split("\n")), path]

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders(path))

    def _with_batch(self, name: str, batch: str, committed: str) -> str | None:
        """The version that added ``batch``, if one with the marker ``committed`` did."""
        fs, pattern = self._fs(f"{self.table_path(name)}/{VERSION_KEY}=*/{_batch_marker(batch)}")
        for found in fs.globStatus(pattern) or []:
            path = found.getPath().getParent().toString()
            if fs.exists(self._fs(f"{path}/{committed}")[1]):
                return path
        return None

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        base = self.table_path(name)
        prefix = VERSION_KEY + "="
        return [d[len(prefix):] for d in self._children(base)
                if d.startswith(prefix) and self._committed(f"{base}/{d}")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    # -- whole tables
    def publish(self, name: str, df: DataFrame, source: str | None = None) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back.

        ``source`` (a fingerprint of the inputs) is kept beside the version
        so :meth:`read_current` can tell whether it is still up to date.
        """
        path = f"{self.table_path(name)}/{VERSION_KEY}={_new_version()}"
        df.write.parquet(path)
        if source is not None:
            fs, marker = self._fs(f"{path}/{_source_marker(source)}")
            fs.create(marker, True).close()
        return self.read(name)

    def read_current(self, name: str, source: str) -> DataFrame | None:
        """The newest committed version of ``name`` built from ``source``, or
        None when the newest version was built from other inputs."""
        versions = self.versions(name)
        if not versions:
            return None
        path = f"{self.table_path(name)}/{VERSION_KEY}={versions[-1]}"
        fs, marker = self._fs(f"{path}/{_source_marker(source)}")
        return self._load(path) if fs.exists(marker) else None

    def append(self, name: str, df: DataFrame, batch: str) -> DataFrame:
        """Add the rows of ``df`` to ``name`` and return them read back.

        If ``batch`` was added before, nothing is written and the rows of then
        are returned."""
        path = self._with_batch(name, batch, SUCCESS)
        if path is None:
            versions = self.versions(name)
            earlier = self.folders(f"{self.table_path(name)}/{VERSION_KEY}={versions[-1]}") if versions else []
            path = f"{self.table_path(name)}/{VERSION_KEY}={_new_version()}"
            self._mark(f"{path}/{EARLIER}", "\n".join(earlier))
            self._mark(f"{path}/{_batch_marker(batch)}")
            df.write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def fingerprint(self, paths: list[str]) -> str:
        """Digest of the files under ``paths`` (path, size, modification time)."""
        import hashlib
        digest = hashlib.sha1()
        for p in paths:
            fs, hpath = self._fs(p)
            files = fs.listFiles(hpath, True)
            entries = []
            while files.hasNext():
                st = files.next()
                entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
            for e in sorted(entries):
                digest.update(e.encode("utf-8"))
        return digest.hexdigest()

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self._load(f"{self.table_path(name)}/{VERSION_KEY}={versions[-1]}")

    # -- partitioned tables
    def publish_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Write the partitions present in ``df`` as a new version of each."""
        path = f"{self.table_path(name)}/{VERSION_KEY}={_new_version()}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.read_partitions(name, partition_by)

    def read_partitions(self, name: str, partition_by: list[str]) -> DataFrame:
        """For every partition, the rows of the newest version holding it."""
        base = self.table_path(name)
        latest: dict[tuple[str, ...], str] = {}
        for version in self.versions(name):
            for leaf in self._leaves(f"{base}/{VERSION_KEY}={version}", len(partition_by)):
                latest[leaf] = version
        if not latest:
            raise FileNotFoundError(f"table {name!r} has no committed partition under {self.root}")
        paths = [f"{base}/{VERSION_KEY}={v}/" + "/".join(leaf) for leaf, v in sorted(latest.items())]
        df = self.spark.read.option("basePath", base).parquet(*paths)
        return df.drop(VERSION_KEY)

    def _leaves(self, path: str, depth: int) -> list[tuple[str, ...]]:
        if depth == 0:
            return [()]
        out = []
        for child in self._children(path):
            if "=" in child and not child.startswith(("_", ".")):
                out += [(child,) + rest for rest in self._leaves(f"{path}/{child}", depth - 1)]
        return out


    # -- groups of tables released together
    def publish_group(self, group: str, tables: dict[str, DataFrame],
                      check: Callable[[dict[str, DataFrame]], object] | None = None,
                      earlier: dict[str, list[str]] | None = None, batch: str | None = None) -> str:
        """Write every table of ``tables`` into one new release of ``group``.

        The release becomes visible only when its ``_RELEASED`` marker is
        written, after the last table has committed, so readers see either
        all the tables of a release or none of them.  ``check`` gets the
        written tables before that; when it raises, the release stays hidden.
        ``earlier`` names folders whose rows a table keeps beside the new ones,
        and ``batch`` what the release adds (see :meth:`released`).
        """
        version = _new_version()
        base = f"{self.table_path(group)}/{VERSION_KEY}={version}"
        for name, df in tables.items():
            if earlier and earlier.get(name):
                self._mark(f"{base}/{name}/{EARLIER}", "\n".join(earlier[name]))
            df.write.mode("append").parquet(f"{base}/{name}")
        if batch is not None:
            self._mark(f"{base}/{_batch_marker(batch)}")
        if check:
            check({name: self.spark.read.parquet(f"{base}/{name}") for name in tables})
        fs, marker = self._fs(f"{base}/{RELEASED}")
        fs.create(marker, False).close()
        return version

    def released(self, group: str, batch: str) -> bool:
        """Whether a complete release of ``group`` added ``batch``."""
        return self._with_batch(group, batch, RELEASED) is not None

    def in_group(self, group: str, name: str) -> bool:
        """Whether the newest complete release of ``group`` has a table ``name``."""
        releases = self.releases(group)
        return bool(releases) and self._committed(f"{self.table_path(group)}/{VERSION_KEY}={releases[-1]}/{name}")

    def group_folders(self, group: str, name: str) -> list[str]:
        """The folders that hold table ``name`` of the newest complete release."""
        return self.folders(f"{self.table_path(group)}/{VERSION_KEY}={self.releases(group)[-1]}/{name}")

    def releases(self, group: str) -> list[str]:
        base = self.table_path(group)
        out = []
        prefix = VERSION_KEY + "="
        for d in self._children(base):
            if d.startswith(prefix):
                fs, marker = self._fs(f"{base}/{d}/{RELEASED}")
                if fs.exists(marker):
                    out.append(d[len(prefix):])
        return out

    def read_group(self, group: str, name: str) -> DataFrame:
        """Table ``name`` of the newest complete release of ``group``."""
        releases = self.releases(group)
        if not releases:
            raise FileNotFoundError(f"group {group!r} has no complete release under {self.root}")
        return self._load(f"{self.table_path(group)}/{VERSION_KEY}={releases[-1]}/{name}")
