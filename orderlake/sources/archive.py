"""Move old landing partitions from many small text files into compressed Parquet.

The landing zone holds text files in folders by entity, ingestion_date and
file_path.  Each run writes the old partitions to a folder of its own in the
archive, reads them back, compares them with the originals, and only then
enters them in the archive's list.  That one entry moves a partition: what is
on the list is read from the archive, everything else from the landing zone.
A run that stops before it leaves the partition where it was, and its files in
the archive are never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.landing import text_lines, with_line_numbers

PARTITION = ["entity", "ingestion_date"]
FILE = [*PARTITION, "file_path"]
_LISTED = "entity string, ingestion_date date, folder string"


def listed(spark: SparkSession, archive: str) -> DataFrame:
    """The archived partitions and the folders that hold them."""
    try:
        return spark.read.schema(_LISTED).parquet(f"{archive}/list")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LISTED)


def _landed(spark: SparkSession, zone: str) -> DataFrame:
    """Lines of the landing zone with the file and the place they come from."""
    return text_lines(spark, zone, "value string, entity string, ingestion_date date, file_path string")


def _digest(lines: DataFrame) -> DataFrame:
    """Number of lines of each partition, and a sum over hashes that changes with any text, file or line number."""
    digest = F.sum(F.xxhash64("file_path", "line_no", "line").cast("decimal(20,0)"))
    return lines.groupBy(*PARTITION).agg(F.count("*").alias("lines"), digest.alias("digest"))


def archive_partitions(spark: SparkSession, zone: str, archive: str, before: dt.date,
                       remove: Callable[[str], None] = lambda folder: None) -> int:
    """Archive all partitions with an ingestion date before `before`; returns how many moved.

    `remove` is called with the folder of each archived partition that still
    lies in the landing zone.  It belongs to the owner of these files, who may
    delete them at once or leave that to the storage.  Running again moves
    nothing twice and offers what an earlier run could not remove.
    """
    known = listed(spark, archive)
    old = _landed(spark, zone).where(F.col("ingestion_date") < F.lit(before))
    waiting = old.join(F.broadcast(known), PARTITION, "left_anti")  # one row for each entity and day
    folder = uuid.uuid4().hex
    (with_line_numbers(waiting, *FILE).repartition(*PARTITION, F.pmod(F.xxhash64("file_path"), F.lit(32)))
     .sortWithinPartitions(*FILE, "line_no")
     .write.option("compression", "zstd").partitionBy(*PARTITION).parquet(f"{archive}/{folder}"))
    moved = 0
    if not waiting.isEmpty():
        written = _digest(spark.read.schema("file_path string, line_no int, line string, entity string, ingestion_date date").parquet(f"{archive}/{folder}"))
        wanted = _digest(with_line_numbers(waiting, *FILE))
        same = wanted.join(written, [*PARTITION, "lines", "digest"], "left_semi").select(*PARTITION, F.lit(folder).alias("folder"))
        moved, expected = same.count(), wanted.count()
        if moved != expected:
            raise RuntimeError(f"{expected - moved} archived partitions differ from their originals; nothing was moved")
        same.coalesce(1).write.mode("append").parquet(f"{archive}/list")
    left = old.select(*PARTITION).distinct().join(listed(spark, archive), PARTITION, "left_semi")
    for entity, day in left.collect():
        remove(f"{zone}/entity={entity}/ingestion_date={day.isoformat()}")
    return moved


def read_zone(spark: SparkSession, zone: str, archive: str) -> DataFrame:
    """All lines, archived or not: entity, ingestion_date, file_path, line_no, line and archived."""
    known = listed(spark, archive)
    columns = [*FILE, "line_no", "line"]
    landed = with_line_numbers(_landed(spark, zone).join(F.broadcast(known), PARTITION, "left_anti"), *FILE)
    lines = landed.select(*columns, F.lit(False).alias("archived"))
    for (folder,) in known.select("folder").distinct().collect():  # one for each run that moved something
        kept = spark.read.schema("file_path string, line_no int, line string, entity string, ingestion_date date") \
            .parquet(f"{archive}/{folder}")
        lines = lines.union(kept.select(*columns, F.lit(True).alias("archived")))
    return lines


def zone_inventory(lines: DataFrame) -> DataFrame:
    """Files and lines of each partition, and whether it lies in the archive."""
    return lines.groupBy(*PARTITION, "archived").agg(
        F.countDistinct("file_path").alias("files"), F.count("*").alias("lines")).select(*PARTITION, "archived", "files", "lines")
