"""Documents of unknown shape in a typed table whose columns follow their fields.

A field is a path of object keys to a value that is no object; arrays stay
whole.  Loads that are added together share a partition, with one stored column
for each field and kind of value that their documents bring.  Stored rows are
never rewritten: they read as NULL in a column that came later, and a field
whose kind changes gets a second stored column, which reading puts together
with the first.  A table of loads says in which partition each load counts.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.functions import json as js
from chartline.functions.dates import week_ending
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources.tables import TableStore

#: Kinds of values, and the type of the stored column that holds each.
STORED_TYPES = {
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "array": T.VariantType(),
    "string": T.StringType(),
}

FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("load_date", T.TimestampNTZType()),
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("kind", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)
LOADS_SCHEMA = T.StructType([T.StructField("load_date", T.TimestampNTZType()), T.StructField("batch", T.LongType())])
FIELDS_LAYOUT = {"document_fields": (FIELDS_SCHEMA, ["batch"]), "document_loads": (LOADS_SCHEMA, ["batch"])}


def value_kind(value: Column, name: Column = None) -> Column:
    """The kind of a variant: a key of ``STORED_TYPES``, ``object``, or ``null``.

    Whole numbers within the range of BIGINT are ``bigint``, however written.
    ``name`` is the value's ``schema_of_variant``, for callers that have it as
    a column, so that it is found once and not for every kind.
    """
    name = F.schema_of_variant(value) if name is None else name
    number = js.get(value, "$", "double")
    whole = name.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$") | (name.isin("DOUBLE", "FLOAT") & (number == F.floor(number)))
    return (
        F.when(value.isNull() | (name == "VOID"), "null")
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .when(name == "BOOLEAN", "boolean")
        .when(whole & js.get(value, "$", "bigint").isNotNull(), "bigint")
        .when(number.isNotNull() & (name != "STRING"), "double")
        .otherwise("string")
    )


def document_fields(docs: DataFrame) -> DataFrame:
    """The distinct paths of object keys in the variants ``doc`` of each load, with the kinds of their values.

    Each pass opens the objects that the one before found, until none is left.
    """
    level = docs.select("load_date", F.array().cast("array<string>").alias("keys"), F.col("doc").alias("value"))
    found = docs.sparkSession.createDataFrame([], "load_date timestamp_ntz, keys array<string>, kind string")
    while True:
        inside = level.select("load_date", "keys", F.explode(js.as_object(F.col("value"))).alias("key", "value"))
        inside = inside.withColumn("name", F.schema_of_variant("value"))
        kind = value_kind(F.col("value"), F.col("name")).alias("kind")
        kinds = inside.select("load_date", F.concat("keys", F.array("key")).alias("keys"), "value", kind)
        # Only objects are opened again, so other values need not be kept.
        level = cut_lineage(kinds.withColumn("value", F.when(F.col("kind") == "object", F.col("value"))))
        if level.isEmpty():
            return found
        found = found.unionByName(level.select("load_date", "keys", "kind").distinct())
        level = level.where("kind = 'object'")


def value_at(doc: Column, keys: list) -> Column:
    """The value that ``keys`` lead to, whatever characters they hold."""
    if all(re.fullmatch(r"[^'?]+", key) for key in keys):
        return js.get(doc, "$" + "".join(f"['{key}']" for key in keys))
    for key in keys:
        doc = js.as_object(doc)[key]
    return doc


def field_name(keys: list) -> str:
    """Keys joined by dots; a dot inside a key has a backslash before it."""
    return ".".join(key.replace(".", "\\.") for key in keys)


def _stored_name(keys: list, kind: str) -> str:
    """Name of a stored column, without dots and backticks.

    Capitals are marked, since column names may not differ in case alone.
    """
    marks = {"^": "^^", ".": "^0", "`": "^1"}
    return "".join(marks.get(c, c if c == c.lower() else "^" + c) for c in field_name(keys)) + ":" + kind


def _by_path(fields: DataFrame) -> DataFrame:
    """Each path with the kinds of its values, and the first load where it leads to a value that is no object."""
    added = F.when(F.col("kind") != "object", F.col("load_date"))
    return fields.groupBy("keys").agg(F.collect_set("kind").alias("kinds"), F.min(added).alias("added_at"))


def _kinds_by_field(paths: DataFrame) -> dict:
    """The kinds of values at each path, as a table's columns have to be known to whoever writes or reads it."""
    rows = paths.select("keys", "kinds").collect()
    return {tuple(r["keys"]): set(r["kinds"]) for r in sorted(rows, key=lambda r: r["keys"])}


def _documents_store(spark: SparkSession, root: str, kinds: dict) -> TableStore:
    columns = [
        T.StructField(_stored_name(keys, kind), STORED_TYPES[kind])
        for keys, found in kinds.items()
        for kind in sorted(found & set(STORED_TYPES))
    ]
    fixed = [T.StructField("row_id", T.StringType()), T.StructField("load_date", T.TimestampNTZType())]
    schema = T.StructType(fixed + columns + [T.StructField("batch", T.LongType())])
    return TableStore(spark, root, {"documents": (schema, ["batch"])})


def _stored_value(doc: Column, keys: tuple, kind: str, kinds: set) -> Column:
    value = value_at(doc, keys)
    if kinds - {"null", kind}:
        value = F.when(value_kind(value) == kind, value)
    elif kind == "array":
        value = F.when(~F.is_variant_null(value), value)
    return value if kind == "array" else js.get(value, "$", kind)


def _last_batch(log: TableStore) -> int:
    return log.read("document_loads").agg(F.max("batch")).first()[0] or 0


def _counting(log: TableStore, rows: DataFrame) -> DataFrame:
    """The rows of complete batches, without those of loads that a later batch has again."""
    latest = F.max("batch").over(Window.partitionBy("load_date"))
    replaced = log.read("document_loads").withColumn("latest", latest).where("batch < latest").select("batch", F.col("load_date").alias("_load"))
    same = (rows["batch"] == replaced["batch"]) & rows["load_date"].eqNullSafe(replaced["_load"])
    return rows.where(rows["batch"] <= _last_batch(log)).join(replaced, same, "left_anti")


def add_loads(spark: SparkSession, root: str, raw: DataFrame) -> None:
    """Store the track documents of whole loads under ``root``.

    Rows whose track is no object are left out.  A load that is offered again,
    for instance after a failure, replaces itself.  Its rows count once the
    table of loads names their partition, which is written last.
    """
    log = TableStore(spark, root, FIELDS_LAYOUT)
    log.create("document_loads")
    number = _last_batch(log) + 1
    batch = F.lit(number).cast("bigint").alias("batch")
    parsed = js.with_parsed(raw, F.col("track"), "_raw", strict=False)
    # Kept, since the columns are known only once all documents have been seen.
    docs = cut_lineage(
        parsed.select("row_id", "load_date", js.track_of(F.col("_raw")).alias("doc")).where(js.is_object(F.col("doc")))
    )
    fields = cut_lineage(document_fields(docs))
    kinds = _kinds_by_field(_by_path(fields))
    store = _documents_store(spark, root, kinds)
    columns = {
        _stored_name(keys, kind): _stored_value(F.col("doc"), keys, kind, found)
        for keys, found in kinds.items()
        for kind in found & set(STORED_TYPES)
    }
    store.replace_partitions("documents", docs.select("row_id", "load_date", batch, *(c.alias(n) for n, c in columns.items())))
    log.replace_partitions("document_fields", fields.select("*", batch))
    log.replace_partitions("document_loads", store.read("documents").where(F.col("batch") == number).select("load_date", "batch").distinct())


def column_type(kinds: set) -> str:
    """Type of a field's column: the one kind of its values, or one that holds all of them."""
    kinds = kinds - {"null", "object"}
    if kinds == {"bigint", "double"}:
        return "double"
    return kinds.pop() if len(kinds) == 1 else "string"


def _field_value(keys: tuple, kinds: set) -> Column:
    wanted = column_type(kinds)
    stored = [(kind, F.col(_stored_name(keys, kind))) for kind in sorted(kinds & set(STORED_TYPES))]
    if not stored:
        return F.lit(None).cast("string")
    if wanted == "array":
        return stored[0][1]
    return F.coalesce(*(js.json_text(c) if kind == "array" else c.cast(wanted) for kind, c in stored))


def _stored_fields(spark: SparkSession, root: str) -> tuple:
    log = TableStore(spark, root, FIELDS_LAYOUT)
    paths = cut_lineage(_by_path(_counting(log, log.read("document_fields"))))
    kinds = _kinds_by_field(paths)
    docs = _counting(log, _documents_store(spark, root, kinds).read("documents"))
    return paths, docs, {keys: found for keys, found in kinds.items() if found != {"object"}}


def typed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents: ``row_id``, ``load_date``, then one typed column for each field, named by its path."""
    _, docs, columns = _stored_fields(spark, root)
    return docs.select("row_id", "load_date", *(_field_value(k, found).alias(field_name(k)) for k, found in columns.items()))


def column_report(spark: SparkSession, root: str) -> DataFrame:
    """One row for each field: its column's type, when it was added, and the rows with and without a value."""
    paths, docs, columns = _stored_fields(spark, root)
    counts = docs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*(F.count(_field_value(keys, found)) for keys, found in columns.items())).cast("array<bigint>").alias("filled"),
    )
    names = [(i, list(k), field_name(k), column_type(found)) for i, (k, found) in enumerate(columns.items())]
    named = spark.createDataFrame(names, "at int, keys array<string>, column_name string, data_type string")
    filled = counts.select("n_rows", F.posexplode("filled").alias("at", "n_filled"))
    return named.join(filled, "at").join(paths, "keys").select(
        "column_name", "data_type", "added_at", "n_filled", (F.col("n_rows") - F.col("n_filled")).alias("n_null")
    )


def track_document_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns of a typed table of all raw track documents, loaded about a quarter of a year at a time."""
    root = new_workdir(spark, "typed-documents")
    raw = read_table(spark, data_dir, "raw_tracks")
    week = week_ending(F.col("load_date"))
    weeks = sorted(r[0] for r in raw.where("load_date is not null").select(week).distinct().collect())
    for first in range(0, len(weeks), 13):
        part = weeks[first : first + 13]
        add_loads(spark, root, raw.where(week.between(part[0], part[-1])))
    add_loads(spark, root, raw.where("load_date is null"))
    return column_report(spark, root)
