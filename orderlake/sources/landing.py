"""The landing zone: newline-delimited JSON under <root>/<entity>/ingestion_date=D/.

Two shapes of the same data are supported:

* files, as written by `land_json` and read by `read_landing_lines` or by
  `spark.read.json` in `load_raw_refresh`;
* a table of lines (entity, ingestion_date, file_path, line_no, line), the
  form every line-level job here takes (typed load, load errors, scans,
  inventories, freshness and drift), because it keeps the file and line
  number of each record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import checkpointed

ENTITY_ID_FIELDS = {"orders": "order_id", "customers": "customer_id", "products": "product_id"}

LINEAGE_TYPES = (("_source", "string", 50), ("_batch_id", "string", 50), ("_ingested_at", "timestamp", None))

# Fixed raw schemas of the typed load: (field, type, width for text).
TYPED_SCHEMAS = {
    "orders": (
        ("order_id", "string", 50), ("customer_id", "string", 50), ("order_status", "string", 30),
        ("order_purchase_timestamp", "timestamp", None), ("order_approved_at", "timestamp", None),
        ("order_delivered_carrier_date", "timestamp", None),
        ("order_delivered_customer_date", "timestamp", None),
        ("order_estimated_delivery_date", "timestamp", None),
        ("price_cents", "bigint", None), ("freight_value_cents", "bigint", None),
        ("product_id", "string", 50), ("order_item_id", "smallint", None), ("seller_id", "string", 50),
        *LINEAGE_TYPES,
    ),
    "customers": (
        ("customer_id", "string", 50), ("customer_unique_id", "string", 50),
        ("customer_zip_code_prefix", "string", 10), ("customer_city", "string", 100),
        ("customer_state", "string", 2), *LINEAGE_TYPES,
    ),
    "products": (
        ("product_id", "string", 50), ("product_category_name", "string", 100),
        ("product_name_length", "smallint", None), ("product_description_length", "smallint", None),
        ("product_photos_qty", "smallint", None), ("product_weight_g", "int", None),
        ("product_length_cm", "smallint", None), ("product_height_cm", "smallint", None),
        ("product_width_cm", "smallint", None), *LINEAGE_TYPES,
    ),
}

INTEGER_TEXT = r"^[+-]?[0-9]+$"
ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|\+00:00)?$"
NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# ---- writing and reading files -------------------------------------------

def land_json(stamped: DataFrame, root: str, entity: str, ingestion_date: dt.date, batch_id: str) -> tuple[str, int]:
    """Write the `line` column of a stamped batch to root/entity/ingestion_date=D/<batch_id>.json.

    Each batch has a folder of its own: landing it again replaces what an
    earlier attempt left there and touches no other batch.  Returns (batch
    folder, rows written); pass a materialised (checkpointed) batch so
    counting it is cheap.
    """
    folder = f"{partition_path(root, entity, ingestion_date)}/{batch_id}.json"
    stamped.select("line").write.mode("overwrite").text(folder)
    return folder, stamped.count()


def partition_path(root: str, entity: str, ingestion_date: dt.date) -> str:
    return f"{root.rstrip('/')}/{entity}/ingestion_date={ingestion_date.isoformat()}"


def read_back_landed(spark: SparkSession, stamped: DataFrame, folder: str, written: int) -> DataFrame:
    """The stamped records whose line is present in the landed folder.

    The landed text is read back and matched by exact line; the number of
    landed lines must equal the `written` count returned by `land_json`.
    """
    landed = spark.read.text(folder).select(F.col("value").alias("line"))
    found = landed.join(stamped.select("line").distinct(), "line", "left_semi").count()
    if found != written:
        raise RuntimeError(f"landed {found} lines of this batch in {folder}, expected {written}")
    return stamped.join(landed.distinct(), "line", "left_semi")


def land_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write a batch as Snappy Parquet (appending) and read the folder back, merging schemas."""
    df.write.mode("append").option("compression", "snappy").parquet(folder)
    return df.sparkSession.read.option("mergeSchema", "true").parquet(folder)


def text_lines(spark: SparkSession, path: str, schema: str = "value string", **options: str) -> DataFrame:
    """Lines of text files (column `line`), with the place of each in the column `place`."""
    lines = spark.read.schema(schema).options(lineSep="\n", **options).text(path)
    return lines.select("*", F.struct("_metadata.file_path", "_metadata.file_block_start",
                                      F.monotonically_increasing_id().alias("row")).alias("place")).withColumnRenamed("value", "line")


def with_line_numbers(lines: DataFrame, *file: str) -> DataFrame:
    """Number the `text_lines` of each file from 1; the columns `file` tell the files apart.

    Several tasks can read a file, and its lines are never joined into one string.
    """
    return lines.withColumn("line_no", F.row_number().over(Window.partitionBy(*file).orderBy("place"))).drop("place")


def read_landing_lines(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Landed files of one entity as a table of lines with file path and line number.

    The ingestion date comes from the partition folder.
    """
    lines = text_lines(spark, f"{root.rstrip('/')}/{entity}", recursiveFileLookup="true").withColumn("file_path", F.col("place.file_path"))
    day = F.regexp_extract("file_path", "/ingestion_date=([0-9-]+)/", 1).cast("date")
    return with_line_numbers(lines, "file_path").select(
        F.lit(entity).alias("entity"), day.alias("ingestion_date"), "file_path", "line_no", "line")


def is_json_object(line: Column) -> Column:
    """Whether a line is exactly one JSON object: inside brackets it is a list with one object."""
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.coalesce(F.schema_of_variant(listed).startswith("ARRAY<OBJECT"), F.lit(False)) \
        & F.try_variant_get(listed, "$[1]", "variant").isNull()


def load_raw_refresh(spark: SparkSession, landing_root: str, target_root: str,
                     entities: Sequence[str] = ("orders", "customers", "products")) -> DataFrame:
    """Drop and rebuild each raw table from every landed file of its entity.

    Reads the whole entity root (every ingestion_date partition), infers
    the union of all fields, keeps the lines that are one JSON object in every
    version, and overwrites `target_root/raw_<entity>`.  Returns the row
    count per entity; an entity without files is an error.
    """
    counts = []
    for entity in entities:
        path = f"{landing_root.rstrip('/')}/{entity}"
        found = spark.read.option("mode", "PERMISSIVE").json(path).schema
        fields = StructType([f for f in found if f.name not in ("_corrupt_record", "ingestion_date")])
        records = spark.read.text(path).where(is_json_object(F.col("value")))
        df = records.select(F.from_json("value", fields).alias("r"), "ingestion_date").select("r.*", "ingestion_date")
        target = f"{target_root.rstrip('/')}/raw_{entity}"
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("ingestion_date").parquet(target))
        loaded = spark.read.parquet(target)
        counts.append(loaded.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(entity).alias("entity"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionAll(c)
    return out


# ---- line-level jobs -------------------------------------------------------

def _parsed(lines: DataFrame) -> DataFrame:
    v = F.try_parse_json("line")
    return lines.withColumn("_v", F.when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), v))


def scan_json(lines: DataFrame, entity: str, fields: Sequence[str] = ()) -> DataFrame:
    """Parse one entity's landed lines: id field as text plus a corrupt-record column.

    Empty lines give no row; a line that is not a JSON object gives a row
    with NULL fields and its text in _corrupt_record.  Values are read as
    text, so a field that is a number in some lines and text in others
    reads as text.  Extra `fields` are returned the same way.
    """
    id_field = ENTITY_ID_FIELDS[entity]
    parsed = _parsed(lines.where((F.col("entity") == entity) & (F.trim("line") != "")))
    text = {f: F.try_variant_get("_v", f"$.{f}", "string").alias(f) for f in fields}
    return parsed.select(
        "file_path", "line_no", "ingestion_date",
        F.try_variant_get("_v", f"$.{id_field}", "string").alias("entity_id"),
        *text.values(),
        F.when(F.col("_v").isNull(), F.col("line")).alias("_corrupt_record"))


def _typed(value: Column, kind: Column, text: Column, target: str, width: int | None) -> Column:
    """The value converted to `target`, or NULL when absent or not convertible."""
    numeric = kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL")
    if target == "string":
        cut = F.substring(text, 1, width) if width else text
        return F.when((kind == "STRING") | numeric, cut)
    if target in ("bigint", "int", "smallint"):
        as_double = F.try_variant_get(value, "$", "double")
        from_number = F.when(numeric & (as_double == F.floor(as_double)), F.try_variant_get(value, "$", target))
        trimmed = F.trim(text)
        from_text = F.when((kind == "STRING") & trimmed.rlike(INTEGER_TEXT), trimmed.try_cast(target))
        return F.coalesce(from_number, from_text)
    if target == "timestamp":
        trimmed = F.trim(text)
        iso = F.regexp_replace(F.regexp_replace(trimmed, r"(Z|\+00:00)$", ""), " ", "T")
        return F.when((kind == "STRING") & trimmed.rlike(ISO_TIME_TEXT), iso.try_cast("timestamp_ntz"))
    raise ValueError(f"unsupported target type {target}")


def type_landed_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Type one entity's landed lines into its fixed raw schema.

    Numeric text becomes numbers, numbers become text, text is cut to its
    width in characters, ISO times (T or space, optional Z or +00:00) are
    taken as UTC.  Each row carries the typed fields plus load-error
    columns: colname (first failing field in schema order, NULL for a line
    that is not a JSON object), raw_field_value and err_reason; all three
    are NULL for a loaded line.  Fields outside the schema are ignored.

    The work is staged in projections (value, its JSON type, typed value
    and ok flag, first failure) so each expression is evaluated once and
    the generated code stays small.  Materialise the result (checkpoint or
    write) before filtering on err_reason: a pushed-down filter would inline
    every conversion into one predicate.
    """
    schema = TYPED_SCHEMAS[entity]
    names = [name for name, _, _ in schema]
    keep = ["entity", "ingestion_date", "file_path", "line_no", "line", "_v"]
    parsed = _parsed(lines.where(F.col("entity") == entity))
    values = parsed.select(*keep, *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_f_{n}") for n in names])
    kinds = values.select(*keep, *[c for n in names for c in (
        F.col(f"_f_{n}"),
        F.schema_of_variant(f"_f_{n}").alias(f"_k_{n}"),
        F.try_variant_get(f"_f_{n}", "$", "string").alias(f"_t_{n}"))])
    typed = kinds.select("*", *[_typed(F.col(f"_f_{n}"), F.col(f"_k_{n}"), F.col(f"_t_{n}"), target, width).alias(n)
                                for n, target, width in schema])
    failures = []
    for name, target, _ in schema:
        absent = F.col(f"_f_{name}").isNull() | (F.col(f"_k_{name}") == "VOID")
        # A parsed number has lost its trailing zeros, so its text comes from the line.
        number = F.regexp_extract("line", rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
        raw = (F.when(F.col(f"_k_{name}") == "STRING", F.col(f"_t_{name}"))
               .when(F.col(f"_k_{name}").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)") & (number != ""), number)
               .otherwise(F.to_json(f"_f_{name}")))
        failures.append(F.when(~absent & F.col(name).isNull(),
                               F.struct(F.lit(name).alias("colname"), raw.alias("raw_field_value"),
                                        F.lit(f"cannot convert to {target}").alias("err_reason"))))
    bad_json = F.struct(F.lit(None).cast("string").alias("colname"),
                        F.lit(None).cast("string").alias("raw_field_value"),
                        F.when(F.trim("line") == "", F.lit("empty line"))
                        .otherwise(F.lit("not a JSON object")).alias("err_reason"))
    error = F.when(F.col("_v").isNull(), bad_json).otherwise(F.coalesce(*failures))
    out = typed.select("entity", "ingestion_date", "file_path", "line_no", *names, error.alias("_err"))
    return out.select("*", "_err.colname", "_err.raw_field_value", "_err.err_reason").drop("_err")


def typed_load(lines: DataFrame, entities: Sequence[str] = ("orders", "customers", "products")) -> DataFrame:
    """Typed rows of every entity (schemas differ, so fields are merged by name)."""
    parts = [type_landed_lines(lines, e) for e in entities]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


ERROR_COLUMNS = ("entity", "ingestion_date", "file_path", "line_no", "colname", "raw_field_value", "err_reason")


def load_raw_typed(lines: DataFrame, target_root: str,
                   entities: Sequence[str] = ("orders", "customers", "products"), replace: bool = False) -> DataFrame:
    """Typed load of landed lines: (entity, loaded, rejected) counts.

    Each entity's typed lines are materialised once (checkpoint), then
    loaded rows are appended to <target_root>/raw_<entity> (partitioned by
    ingestion_date) and rejected lines to <target_root>/load_errors, one
    row per line with the first failing column.  With `replace` the tables
    are overwritten instead, so that a repeated load leaves one copy.
    """
    parts = []
    for i, entity in enumerate(entities):
        mode = "overwrite" if replace else "append"
        typed = checkpointed(type_landed_lines(lines, entity))
        ok = typed.where(F.col("err_reason").isNull())
        (ok.drop("colname", "raw_field_value", "err_reason", "entity", "file_path", "line_no")
         .write.mode(mode).option("partitionOverwriteMode", "static")
         .partitionBy("ingestion_date").parquet(f"{target_root}/raw_{entity}"))
        (typed.where(F.col("err_reason").isNotNull()).select(*ERROR_COLUMNS)
         .write.mode(mode if i == 0 else "append").parquet(f"{target_root}/load_errors"))
        parts.append(typed.agg(F.count_if(F.col("err_reason").isNull()).alias("loaded"),
                               F.count_if(F.col("err_reason").isNotNull()).alias("rejected"))
                     .select(F.lit(entity).alias("entity"), "loaded", "rejected"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def load_errors(errors: DataFrame, file_path: str | None = None, limit: int = 100) -> DataFrame:
    """Rejected lines of the typed load, newest ingestion date first, at most `limit`.

    `errors` is the load_errors table written by `load_raw_typed` (or any
    frame with its columns); the order is a bounded top-k.
    """
    rejects = errors.where(F.col("err_reason").isNotNull())
    if file_path is not None:
        rejects = rejects.where(F.col("file_path") == file_path)
    return (rejects.orderBy(F.col("ingestion_date").desc_nulls_last(), "file_path", "line_no")
            .limit(limit)
            .select("file_path", "line_no", "colname", "raw_field_value", "err_reason"))


def partition_inventory(lines: DataFrame, entity: str, ingestion_date: dt.date | Column) -> DataFrame:
    """Files of one entity and ingestion date with their line counts (empty and corrupt included)."""
    day = ingestion_date if isinstance(ingestion_date, Column) else F.lit(ingestion_date)
    return (lines.where((F.col("entity") == entity) & (F.col("ingestion_date") == day))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("lines")))


def partition_files(spark: SparkSession, root: str, entity: str, ingestion_date: dt.date) -> DataFrame:
    """Files of one landed partition with their line counts (from storage); empty if absent."""
    folder = partition_path(root, entity, ingestion_date)
    try:
        lines = spark.read.option("recursiveFileLookup", "true").text(folder)  # one folder a batch
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "file_path string, lines bigint")
        raise
    return lines.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("lines"))


def source_freshness(lines: DataFrame, as_of: dt.date, max_age_days: int = 1) -> DataFrame:
    """Per entity: first and last ingestion date, staleness and count of missing dates."""
    stats = lines.groupBy("entity").agg(
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
        F.countDistinct("ingestion_date").alias("_dates"))
    days_stale = F.datediff(F.lit(as_of), F.col("last_date")).cast("long")
    return stats.select(
        "entity", "first_date", "last_date", days_stale.alias("days_stale"),
        (days_stale > F.lit(max_age_days)).alias("is_stale"),
        (F.datediff("last_date", "first_date") + 1 - F.col("_dates")).cast("long").alias("missing_dates"))


def missing_partition_dates(lines: DataFrame) -> DataFrame:
    """(entity, missing_date) for every calendar date between an entity's first and
    last ingestion dates that has no line; the date spine is calendar-bounded."""
    dates = lines.select("entity", "ingestion_date").distinct()
    spans = dates.groupBy("entity").agg(F.min("ingestion_date").alias("lo"), F.max("ingestion_date").alias("hi"))
    spine = spans.select("entity", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    return spine.join(dates, (spine["entity"] == dates["entity"]) & (spine["missing_date"] == dates["ingestion_date"]),
                      "left_anti")


JSON_TYPES = ("array", "boolean", "decimal", "integer", "object", "string")


def _json_type(kind: Column, text: Column) -> Column:
    """Variant type name and source text -> JSON type name (string, integer, decimal, boolean, object, array).

    A number with a fraction or exponent is a decimal even if its value is whole."""
    number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
    return (F.when(kind == "STRING", F.lit("string"))
            .when(number & text.rlike("[.eE]"), F.lit("decimal"))
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
            .when(kind.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("integer"))
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .when(kind.startswith("ARRAY"), F.lit("array")))


def schema_drift(lines: DataFrame) -> DataFrame:
    """Fields added, removed or retyped between consecutive ingestion dates per entity.

    Lines are parsed once into (entity, date, field, JSON type) facts,
    reduced to one row per field and date, and each date is compared with
    the entity's previous date that has parseable lines.  Everything after
    the first aggregation is sized by fields times dates, not by lines.
    """
    parsed = _parsed(lines)
    kv = parsed.where(F.col("_v").isNotNull()).select(
        "entity", "ingestion_date", F.from_json("line", "map<string,string>").alias("texts"),
        F.explode(F.try_variant_get("_v", "$", "map<string,variant>")).alias("field", "value"))
    kinds = kv.select("entity", "ingestion_date", "field",
                      _json_type(F.schema_of_variant("value"), F.col("texts")[F.col("field")]).alias("type"))
    # One flag for each type: collecting sets would sort all lines once a task meets many fields.
    fields = kinds.groupBy("entity", "ingestion_date", "field").agg(
        F.concat_ws(",", *(F.when(F.bool_or(F.col("type") == t), t) for t in JSON_TYPES)).alias("types"))
    dates = fields.select("entity", "ingestion_date").distinct()
    w = Window.partitionBy("entity").orderBy("ingestion_date")
    steps = dates.select("entity", "ingestion_date", F.lag("ingestion_date").over(w).alias("previous_date")) \
        .where(F.col("previous_date").isNotNull())
    now = fields.join(steps, ["entity", "ingestion_date"]).select(
        "entity", "ingestion_date", "previous_date", "field", F.col("types").alias("new_types"))
    before = fields.join(steps.withColumnRenamed("ingestion_date", "_next")
                         .withColumnRenamed("previous_date", "ingestion_date"), ["entity", "ingestion_date"]) \
        .select("entity", F.col("_next").alias("ingestion_date"), F.col("ingestion_date").alias("previous_date"),
                "field", F.col("types").alias("old_types"))
    both = now.join(before, ["entity", "ingestion_date", "previous_date", "field"], "full")
    change = (F.when(F.col("old_types").isNull(), F.lit("added"))
              .when(F.col("new_types").isNull(), F.lit("removed"))
              .when(F.col("old_types") != F.col("new_types"), F.lit("retyped")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("entity", "ingestion_date", "previous_date", "field", "change", "old_types", "new_types"))


SOURCE_FRESHNESS_SQL_TEMPLATE = """
select entity, min(ingestion_date) as first_date, max(ingestion_date) as last_date,
       cast(datediff('day', max(ingestion_date), date '{as_of}') as bigint) as days_stale,
       datediff('day', max(ingestion_date), date '{as_of}') > {max_age} as is_stale,
       cast(datediff('day', min(ingestion_date), max(ingestion_date)) + 1 - count(distinct ingestion_date) as bigint)
         as missing_dates
from landing_records group by 1
"""

PARTITION_INVENTORY_LATEST_SQL_TEMPLATE = """
select file_path, count(*) as lines from landing_records
where entity = '{entity}'
  and ingestion_date = (select max(ingestion_date) from landing_records where entity = '{entity}')
group by 1
"""
