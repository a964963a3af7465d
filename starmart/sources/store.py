"""The star store: Parquet folders, and one small file that says which of them are the star.

Every load writes its rows to new folders and never touches those already there.  Written
last, the file ``_star.json`` names the folders that make up the star from then on.
Readers follow it, so they see all tables of a load at once or none of them, and a load
that stops anywhere leaves the star as it was.

The fact and the report totals are split by flight month, so that one month can be
replaced without rewriting the others.  Folders that the file no longer names stay on
disk, where running readers may still use them; ``unused_folders`` lists them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas

SUCCESS_MARKER = "_SUCCESS"
POINTER = "_star.json"
MONTH = "flight_month"

# Running totals of the delay reports, kept beside the star.
REPORT_TOTALS = "report_totals"
TOTALS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("flights", T.LongType()),
    T.StructField("minutes", T.LongType()),
])
# Flight records that no load could take yet, with all their source columns.
REJECTED = "rejected_flights"

SCHEMAS = {**schemas.STAR_SCHEMAS, REPORT_TOTALS: TOTALS_SCHEMA}
MONTHLY = ("f_flights", REPORT_TOTALS)


class IncompleteTable(RuntimeError):
    """There is no star in the folder: none was stored, or its first load stopped part way."""


class Superseded(RuntimeError):
    """Another load published its star while this one ran; run this one again."""


@dataclass(frozen=True)
class Published:
    """What ``_star.json`` holds.

    ``folders`` lists each table's folders, ``last_ids`` the highest id each table has
    used, and ``deliveries`` the deliveries taken in, each with the last of its numbers.
    """

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)

    def with_folders(self, added: dict[str, list[str]], replaced: tuple[str, ...] = (),
                     month: str | None = None) -> "Published":
        """Add folders; those of ``replaced`` tables, or of one month's rows, go."""
        folders = {}
        for name in {**self.folders, **added}:
            kept = [] if name in replaced else self.folders.get(name, [])
            if month and name in MONTHLY:
                kept = [f for f in kept if not f.endswith(f"/{MONTH}={month}")]
            folders[name] = kept + added.get(name, [])
        return replace(self, folders=folders)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def _subfolders(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# ---------------------------------------------------------------- the star's file

def published(spark: SparkSession, root: str) -> Published:
    """The star that readers see now; version 0, without folders, if there is none."""
    p, fs = _hadoop_path(spark, table_path(root, POINTER))
    if not fs.exists(p):
        return Published()
    stream = fs.open(p)
    try:
        return Published(**json.loads(
            spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def publish(spark: SparkSession, root: str, star: Published) -> None:
    """Make ``star``, built on the version that it carries, the one that readers see.

    The file is written aside and renamed over the old one in one step.
    """
    if published(spark, root).version != star.version:
        raise Superseded(f"the star in {root} has changed since this load began")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, fs = _hadoop_path(spark, table_path(root, POINTER))
    target = fs.makeQualified(target)
    aside = jvm.org.apache.hadoop.fs.Path(f"{target.toString()}.{uuid.uuid4().hex}")
    # A file system of its own, so that no checksum file has to be renamed as well.
    own = jvm.org.apache.hadoop.fs.FileSystem.newInstance(target.toUri(), conf)
    try:
        own.setWriteChecksum(False)
        stream = own.create(aside)
        stream.write(json.dumps(asdict(replace(star, version=star.version + 1)), indent=1).encode())
        stream.close()
    finally:
        own.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    over = spark.sparkContext._gateway.new_array(rename, 1)
    over[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(aside, target, over)


# ---------------------------------------------------------------- rows

def write_part(df: DataFrame, root: str, name: str) -> list[str]:
    """Write rows of one table to a new folder; returns its folders, relative to ``root``.

    Star tables are conformed by column name first, so a frame whose columns come in
    another order cannot swap two measures.  Rows of a monthly table carry ``MONTH``, a
    text such as 2015-09, besides; each month becomes a folder.
    """
    folder = f"{name}/{uuid.uuid4().hex}"
    if name in SCHEMAS:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields],
                       *([MONTH] if name in MONTHLY else []))
    if name not in MONTHLY:
        df.write.parquet(table_path(root, folder))
        return [folder]
    df.write.partitionBy(MONTH).parquet(table_path(root, folder))
    return [f"{folder}/{month}" for month in _subfolders(df.sparkSession, table_path(root, folder))]


def read_part(spark: SparkSession, root: str, name: str, star: Published) -> DataFrame:
    """One table of ``star``, empty if the star has no rows of it."""
    paths = [table_path(root, folder) for folder in star.folders.get(name, [])]
    if not paths:
        return spark.createDataFrame([], SCHEMAS.get(name, T.StructType()))
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(*paths)


def _visible(spark: SparkSession, root: str) -> Published:
    star = published(spark, root)
    if not star.version:
        raise IncompleteTable(f"no star is stored in {root}")
    return star


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the published star; raise ``IncompleteTable`` if there is none.

    Use ``read_star`` to read several tables of one and the same star.
    """
    return read_part(spark, root, name, _visible(spark, root))


def read_star(spark: SparkSession, root: str):
    """The four tables of the star published now, as a ``plans.star.Star``.

    They belong together even if another load is published meanwhile.
    """
    from starmart.plans.star import Star
    star = _visible(spark, root)
    return Star(**{name: read_part(spark, root, name, star) for name in schemas.STAR_SCHEMAS})


def register_views(spark: SparkSession, root: str) -> None:
    """Make the four stored tables visible to SQL under their own names."""
    for name, frame in read_star(spark, root).tables().items():
        frame.createOrReplaceTempView(name)


def unused_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of replaced rows and stopped loads, relative to ``root``.

    They can be removed once no load and no reader of an older star runs.
    """
    star = published(spark, root)
    used = {"/".join(folder.split("/")[:2]) for folders in star.folders.values() for folder in folders}
    return [f"{name}/{folder}" for name in (*SCHEMAS, REJECTED)
            for folder in _subfolders(spark, table_path(root, name)) if f"{name}/{folder}" not in used]


def left_parts(spark: SparkSession, root: str, name: str) -> list[list[str]]:
    """Whole parts of one table that stopped loads wrote and no star names."""
    found = []
    for folder in unused_folders(spark, root):
        if folder.startswith(f"{name}/") and path_exists(
                spark, f"{table_path(root, folder)}/{SUCCESS_MARKER}"):
            months = [f"{folder}/{m}" for m in _subfolders(spark, table_path(root, folder))]
            found.append(months if name in MONTHLY else [folder])
    return found
