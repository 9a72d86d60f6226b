"""Session settings the jobs rely on, and where they keep their state."""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_KEY = "civicflow.warehouse.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and keep adaptive execution on.

    Landed times carry no zone and are read as UTC; day and month
    boundaries in every job are UTC boundaries.  Many page files are listed
    in a few tasks for each core: by default Spark starts one task per file.
    Java never compiles methods beyond 8,000 bytes of code, such as staging's
    44 columns in one, so Spark splits those up.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    import civicflow
    ship_package(spark, civicflow)
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of published tables: ``civicflow.warehouse.dir`` if set,
    else Spark's SQL warehouse folder."""
    root = spark.conf.get(WAREHOUSE_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local session), a folder under the
    warehouse is set as the checkpoint folder and used from then on.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_dir(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def register_source(spark: SparkSession, source: type) -> None:
    """Register a Python data source for streams too.

    Spark plans and commits those in Python processes of the driver's machine,
    which look for modules in PYTHONPATH only, so the shipped packages go there.
    """
    import os
    import sys
    from pyspark import SparkFiles

    environment = spark.sparkContext.environment
    before = environment.get("PYTHONPATH")
    shipped = [p for p in sys.path if p.startswith(SparkFiles.getRootDirectory())]
    environment["PYTHONPATH"] = os.pathsep.join([*shipped, *filter(None, [before])])
    try:
        spark.dataSource.register(source)
    finally:
        environment.pop("PYTHONPATH")
        if before is not None:
            environment["PYTHONPATH"] = before


def _package_files(package) -> tuple[str, list[str], str]:
    """(package folder, its source files, a digest of their names and contents)."""
    import hashlib
    import os

    root = os.path.dirname(os.path.abspath(package.__file__))
    files = []
    for folder, dirs, names in os.walk(root):
        dirs[:] = sorted(d for d in dirs if d != "__pycache__")
        files += [os.path.join(folder, n) for n in sorted(names) if n.endswith((".py", ".sql"))]
    digest = hashlib.sha1()
    for f in files:
        digest.update(os.path.relpath(f, root).encode())
        with open(f, "rb") as fh:
            digest.update(fh.read())
    return root, files, digest.hexdigest()[:12]


def code_digest() -> str:
    """Digest of this package's source, so results built by other code are
    never mistaken for current ones."""
    import civicflow
    return _package_files(civicflow)[2]


def ship_package(spark: SparkSession, package) -> None:
    """Make a Python package importable in executor Python workers.

    The package folder is zipped (once per content hash) into
    ``{warehouse}/_code/`` through the Hadoop file system API and added with
    ``addPyFile``, which distributes it to every executor.
    """
    import io
    import os
    import zipfile

    root, files, tag = _package_files(package)
    name = os.path.basename(root)
    key = f"civicflow.shipped.{name}"
    if spark.conf.get(key, None) == tag:
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in files:
            zf.write(f, os.path.join(name, os.path.relpath(f, root)))
    target = f"{warehouse_dir(spark)}/_code/{name}-{tag}.zip"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(buf.getvalue()))
        out.close()
    spark.sparkContext.addPyFile(fs.makeQualified(hpath).toString())
    spark.conf.set(key, tag)
