"""Versions of the lasting master table.

A store is a folder that holds what jobs have made of the master. Each version
is described by one small manifest: the folders of its rows by key year,
whether the rows of the original table still belong to it, and the lead lists
published last. Jobs read the newest manifest, write new files beside the old
ones and publish the next manifest. Files are never changed, so a reader keeps
a whole version, earlier versions stay readable, and only the years that a
job touches are written again.

A manifest is put in place by a rename that fails if that version exists. A
job that comes second therefore notices, looks at the new version and decides
again: two loads at once cannot add one trial twice. This needs a file system
with such a rename (HDFS, or a local folder); on a plain object store, run one
writing job at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions import ustrip

#: Session setting that names the store all jobs use unless they are given one.
STORE_SETTING = "spark.trialscope.master"


@dataclass(frozen=True)
class Version:
    """One state of the master: ``years`` has the row folders of each key year, relative to the store."""

    number: int = 0
    job: str = ""
    original: bool = True
    years: dict[str, list[str]] = field(default_factory=dict)
    views: str | None = None

    def with_added(self, folders: dict[str, str]) -> Version:
        """This version with one more folder of rows for each of some years."""
        return replace(self, years=self.years | {y: [*self.years.get(y, []), f] for y, f in folders.items()})

    def with_replaced(self, folders: dict[str, str], touched: set[str]) -> Version:
        """This version with all rows of the ``touched`` years replaced."""
        kept = {y: f for y, f in self.years.items() if y not in touched}
        return replace(self, original=False, years=kept | {y: [f] for y, f in folders.items()})

    def folders(self, years: set[str] | None = None) -> list[str]:
        """Row folders, of all years or of some, in the order in which they were written."""
        return sorted(f for y, some in self.years.items() if years is None or y in years for f in some)


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, at = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(at)) if fs.exists(at) else []


def store_of(spark: SparkSession, store: str | None) -> str | None:
    """The store a job was given, else the one that the session names, else none."""
    found = store or spark.conf.get(STORE_SETTING, None)
    return found.rstrip("/") if found else None


def versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of all published versions, ascending."""
    return [int(n.removesuffix(".json")) for n in _names(spark, f"{store}/versions") if n.endswith(".json")]


def read_version(spark: SparkSession, store: str | None, number: int | None = None) -> Version:
    """A published version, by default the newest; before the first one, the original table alone."""
    published = versions(spark, store) if store else []
    if not published and not number:
        return Version()
    fs, at = _file_system(spark, f"{store}/versions/{published[-1] if number is None else number:08d}.json")
    stream = fs.open(at)
    try:
        return Version(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def folders_added(spark: SparkSession, store: str, job: str) -> list[str]:
    """Row folders that runs of ``job`` brought into the master, in the order in which they were written."""
    found, before = [], set()
    for number in versions(spark, store):
        version = read_version(spark, store, number)
        now = set(version.folders())
        found += sorted(now - before) if version.job == job else []
        before = now
    return found


def publish(spark: SparkSession, store: str, version: Version) -> bool:
    """Make ``version`` the newest one in one step; False if another job has published that number."""
    fs, drafted = _file_system(spark, f"{store}/versions/.draft-{uuid.uuid4().hex}")
    stream = fs.create(drafted, False)
    stream.write(bytearray(json.dumps(asdict(version), ensure_ascii=False).encode()))
    stream.close()
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(drafted.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    never_over = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    never_over[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    try:
        files.rename(drafted, jvm.org.apache.hadoop.fs.Path(f"{store}/versions/{version.number:08d}.json"), never_over)
        return True
    except Py4JJavaError as error:
        fs.delete(drafted, False)
        if "FileAlreadyExistsException" in str(error.java_exception.getClass()):
            return False
        raise


def change(spark: SparkSession, store: str, job: str, decide: Callable[[Version], Version]) -> Version:
    """Publish what ``decide`` makes of the newest version; asked again if another job was faster.

    Nothing is published if it returns the version as it was.
    """
    while True:
        now = read_version(spark, store)
        new = decide(now)
        if new == now or publish(spark, store, new := replace(new, number=now.number + 1, job=job)):
            return new


def year_of_key(key: str = "sn"):
    """The folder year of a key: its first four digits, or ``other`` for a key that isn't a number of five digits or more."""
    trimmed = ustrip(F.col(key))
    return F.when(trimmed.rlike("^[0-9]{5,}$"), F.substring(trimmed, 1, 4)).otherwise(F.lit("other"))


def write_rows(spark: SparkSession, store: str, rows: DataFrame, after: Version) -> dict[str, str]:
    """Write master rows into a new folder for each key year; the folders, relative to the store.

    Large years are spread over several tasks, small ones share one.
    """
    name = f"rows/{after.number + 1:08d}-{uuid.uuid4().hex[:8]}"
    dated = rows.withColumn("year", year_of_key()).hint("rebalance", "year")
    dated.write.mode("errorifexists").partitionBy("year").parquet(f"{store}/{name}")
    return {n.removeprefix("year="): f"{name}/{n}" for n in _names(spark, f"{store}/{name}") if n.startswith("year=")}
