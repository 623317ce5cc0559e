"""Erase customers from the landing zone and the raw tables.

Later loads and rebuilds read both, so a customer who is left in either comes
back.  Customer records go.  Order records stay, because revenue counts them,
but lose their customer_id.

Each store is a catalog table over partition folders.  Only partitions that
hold such a customer are written again, to a new folder, and then switched in
the catalog.  Before a switch the old folder goes on a list, so that a run
after a stop still knows which older copies are left to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import checkpointed
from orderlake.sources.landing import is_json_object

#: Most ids that are sent to every task; more are joined by a shuffle.
MOST_SENT = 2_000_000
REMOVED, EMPTIED = "removed", "emptied"
_ID_FIELD = r'("customer_id"\s*+:\s*+)'
_ANY_VALUE = r'(?:"(?:[^"\\]++|\\.)*+"|[^\s,}]++)'


@dataclass(frozen=True)
class Store:
    """A partitioned catalog table, its file format, and the folder for its new partitions and its list.

    Partition columns hold no NULL and only characters that a folder name may have.
    """

    table: str
    format: str
    root: str


def create_store(rows: DataFrame, table: str, file_format: str, root: str, by: list[str]) -> Store:
    """Write rows to partition folders under `root` and name them as a catalog table.

    Each task writes a file to every partition it has rows of, so bring the
    rows of small partitions together first.
    """
    spark, first = rows.sparkSession, f"{root}/{uuid.uuid4().hex}"
    _write(rows, file_format, by, first)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {file_format} PARTITIONED BY ({', '.join(by)}) LOCATION '{first}'")
    spark.catalog.recoverPartitions(table)
    return Store(table, file_format, root)


def _write(rows: DataFrame, file_format: str, by: list[str], folder: str) -> None:
    codec = "gzip" if file_format == "text" else "zstd"
    rows.write.format(file_format).option("compression", codec).partitionBy(*by).save(folder)


def requested_ids(requests: DataFrame) -> DataFrame:
    """The ids of customers to erase (column erased_id), each once; NULL and blank ones ask for nothing."""
    asked = requests.where((F.col("entity") == "customers") & F.col("requested_key").rlike(r"\S"))
    return asked.select(F.col("requested_key").alias("erased_id")).distinct()


# ---- what happens to each row: the cleaned row and its `outcome`, NULL where it stays as it is ----

def judged_customers(rows: DataFrame, ids: DataFrame) -> DataFrame:
    found = rows.join(ids, F.col("customer_id") == F.col("erased_id"), "left")
    return found.select(*rows.columns, F.when(F.col("erased_id").isNotNull(), REMOVED).alias("outcome"))


def judged_orders(rows: DataFrame, ids: DataFrame) -> DataFrame:
    found = rows.join(ids, F.col("customer_id") == F.col("erased_id"), "left")
    kept = F.when(F.col("erased_id").isNull(), F.col("customer_id")).alias("customer_id")
    return found.select(*(kept if c == "customer_id" else c for c in rows.columns),
                        F.when(F.col("erased_id").isNotNull(), EMPTIED).alias("outcome"))


def _without_id(line: Column, customer_id: Column) -> Column:
    """The JSON text with null as customer_id and every other character kept."""
    as_written = F.regexp_replace(line, F.concat(F.lit(_ID_FIELD + r'"\Q'), customer_id, F.lit(r'\E"')), F.lit("$1null"))
    left = F.try_variant_get(F.try_parse_json(as_written), "$.customer_id", "string").isNotNull()
    # Ids written as numbers or with escaped characters.
    return F.when(left, F.regexp_replace(line, _ID_FIELD + _ANY_VALUE, "$1null")).otherwise(as_written)


def judged_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Landed lines (columns entity and value).

    A line that is no JSON object can't be emptied.  It goes if it has such an
    id between double quotes, whatever its entity.
    """
    read = lines.withColumn("whole", is_json_object(F.col("value")))
    parts = F.split("value", '"', -1)
    quoted = F.filter(parts, lambda part, i: (i > 0) & (i < F.size(parts) - 1))
    broken = (read.where(~F.col("whole")).select("value", F.explode(quoted).alias("erased_id"))
              .join(ids, "erased_id", "left_semi").select(F.lit(False).alias("by_id"), F.col("value").alias("erased_id")).distinct())
    wanted = ids.select(F.lit(True).alias("by_id"), "erased_id").unionByName(broken)
    owner = F.when(F.col("whole") & F.col("entity").isin("customers", "orders"),
                   F.try_variant_get(F.try_parse_json("value"), "$.customer_id", "string"))
    # Lines without an owner look for their own text, which spreads them over all tasks.
    found = read.withColumn("owner", owner).join(
        wanted, (F.col("owner").isNotNull() == F.col("by_id")) & (F.coalesce("owner", "value") == F.col("erased_id")), "left")
    outcome = (F.when(F.col("erased_id").isNull(), None)
               .when(F.col("by_id") & (F.col("entity") == "orders"), EMPTIED).otherwise(REMOVED))
    value = F.when(outcome == EMPTIED, _without_id(F.col("value"), F.col("owner"))).otherwise(F.col("value")).alias("value")
    return found.select(*(value if c == "value" else c for c in lines.columns), outcome.alias("outcome"))


# ---- writing partitions again ------------------------------------------------------------

def _replaced(spark: SparkSession, store: Store) -> set[str]:
    """Folders that earlier runs have replaced or were about to."""
    try:
        return {r.folder for r in spark.read.schema("folder string").parquet(f"{store.root}/replaced").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def _switch(spark: SparkSession, store: Store, partition: dict, folder: str | None) -> None:
    """Point a partition to a new folder, or drop it if nothing is left in it."""
    spec = ", ".join(f"`{name}` = '{value}'" for name, value in partition.items())
    change = f"PARTITION ({spec}) SET LOCATION '{folder}'" if folder else f"DROP IF EXISTS PARTITION ({spec})"
    spark.sql(f"ALTER TABLE {store.table} {change}")


def erase_from(spark: SparkSession, store: Store, judge: Callable[[DataFrame, DataFrame], DataFrame], ids: DataFrame,
               remove: Callable[[str], None]) -> tuple[int, int, int]:
    """Erase `ids` from one store; returns the rows removed, emptied and remaining.

    `remove` is called with the URL of each folder that no partition uses any
    more.  It belongs to the owner of the files, and may meet a folder twice.
    Up to MOST_SENT ids go to every task, so that table rows stay where they are read.
    """
    few = ids.count() <= MOST_SENT
    if few:
        ids = F.broadcast(ids)
    by = [c.name for c in spark.catalog.listColumns(store.table) if c.isPartition]
    name = F.concat_ws("/", *(F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in by))
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    table = spark.table(store.table)
    # One row for each partition of the catalog, which lists them on the driver anyway.
    held = judge(table.select("*", place.alias("place")), ids).groupBy(*by, name.alias("name")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("outcome") == REMOVED).alias(REMOVED),
        F.count_if(F.col("outcome") == EMPTIED).alias(EMPTIED),
        F.max(F.regexp_extract("place.file_path", "^(.*)/", 1)).alias("folder")).collect()
    touched = [p for p in held if p[REMOVED] or p[EMPTIED]]
    if touched:
        new = f"{store.root}/{uuid.uuid4().hex}"
        old = table.where(name.isin([p["name"] for p in touched])).select("*", place.alias("place"))
        cleaned = judge(old, ids).where(~F.col("outcome").eqNullSafe(REMOVED))
        # Landed lines may be joined by their text, which moves them.
        if not few or judge is judged_lines:
            cleaned = cleaned.repartitionByRange(*by, "place")
        _write(cleaned.sortWithinPartitions(*by, "place").drop("place", "outcome"), store.format, by, new)
        expected = sum(p["rows"] - p[REMOVED] for p in touched)
        written = spark.read.format(store.format).schema(table.schema).load(new).count() if expected else 0
        if written != expected:
            raise RuntimeError(f"{store.table}: {written} cleaned rows were written, expected {expected}; nothing was switched")
        spark.createDataFrame([(p["folder"],) for p in touched], "folder string").coalesce(1) \
            .write.mode("append").parquet(f"{store.root}/replaced")
        for p in touched:
            _switch(spark, store, {c: p[c] for c in by}, f"{new}/{p['name']}" if p["rows"] > p[REMOVED] else None)
        spark.catalog.refreshTable(store.table)
    in_use = {p["folder"] for p in held} - {p["folder"] for p in touched}
    for folder in sorted(_replaced(spark, store) - in_use):
        remove(folder)
    removed, emptied = (sum(p[k] for p in held) for k in (REMOVED, EMPTIED))
    return removed, emptied, sum(p["rows"] for p in held) - removed


def erase_customers(spark: SparkSession, requests: DataFrame, landing: Store, customers: Store, orders: Store,
                    remove: Callable[[str], None]) -> DataFrame:
    """Erase the requested customers from all three stores: store, removed, emptied, remaining.

    The landing zone comes first, so that a load between the steps of a stopped
    run brings nobody back.  Running again finishes what a stopped run began,
    and then changes nothing.  Rebuild the marts afterwards.
    """
    ids = checkpointed(requested_ids(requests))
    stores = (("landing_records", landing, judged_lines), ("raw_customers", customers, judged_customers),
              ("raw_orders", orders, judged_orders))
    return spark.createDataFrame([(name, *erase_from(spark, store, judge, ids, remove)) for name, store, judge in stores],
                                 "store string, removed long, emptied long, remaining long")
