"""Table lifecycle, history rollover and the weekly refresh.

The current table holds one partition per transform run, named after a unique
``run_id``; the history table is partitioned by archive batch and carries each row's chart week.  Rollover copies
every current run into history with dynamic partition overwrite and only then
empties the current table, so a rerun after a failure between the two steps
rewrites the same history partitions instead of duplicating them.  The jobs
assume one writer at a time.
"""

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartline.functions import audit
from chartline.functions.dates import week_ending
from chartline.plans.load import LOAD_LAYOUTS, load_files, loaded_ids
from chartline.plans.transform import chart_rows
from chartline.schemas import CHART_COLUMNS
from chartline.session import cut_lineage, new_workdir, read_table
from chartline.sources.tables import TableStore, run_id_of

CHART_TABLES = ["raw_tracks", "chart_current", "chart_history"]
IMPORTED = "imported"

TRANSFORM_LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("run_time", T.TimestampNTZType()),
        T.StructField("done", T.BooleanType()),
        T.StructField("run_id", T.StringType()),
    ]
)
CHART_LAYOUTS = dict(LOAD_LAYOUTS, transform_log=(TRANSFORM_LOG_SCHEMA, ["run_id"]))


def chart_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, CHART_LAYOUTS)


def setup_tables(store: TableStore, reset=()) -> None:
    """Create the raw, current and history tables when absent; reset those named in ``reset``.

    Existing tables keep their rows unless reset.
    """
    for name in CHART_TABLES:
        if name in reset:
            store.reset(name)
        else:
            store.create(name)
    store.create("load_log")
    store.create("transform_log")


def import_chart_tables(store: TableStore, current: DataFrame = None, history: DataFrame = None) -> None:
    """Adopt existing chart tables: current rows by run, history rows as one imported batch."""
    if current is not None:
        store.append(
            "chart_current",
            current.select(*CHART_COLUMNS).withColumn(
                "run_id", F.concat(run_id_of(F.col("load_timestamp")), F.lit(f"-{uuid.uuid4().hex}"))
            ),
        )
    if history is not None:
        store.append(
            "chart_history",
            history.select(*CHART_COLUMNS).withColumns(
                {"week_ending": week_ending(F.col("load_timestamp")), "archive_id": F.lit(IMPORTED)}
            ),
        )


def rollover(store: TableStore, consume=None) -> bool:
    """Archive every row of the current table into history, then empty the current table.

    ``consume()``, when given, runs before the table is emptied, for readers
    such as a change feed that must see its rows first.  Returns False (and does nothing) when the current table has no rows.
    """
    store.create("chart_current")
    store.create("chart_history")
    current = store.read("chart_current")
    if current.isEmpty():
        return False
    rows = current.withColumns(
        {
            "week_ending": week_ending(F.col("load_timestamp")),
            "archive_id": F.concat(F.lit("run-"), F.col("run_id")),
        }
    )
    store.replace_partitions("chart_history", rows)
    if consume is not None:
        consume()
    store.reset("chart_current")
    return True


def history_rows(store: TableStore) -> DataFrame:
    return store.read("chart_history").select(*CHART_COLUMNS, "week_ending")


def rollover_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the current chart table into history (twice: the rerun must change nothing).

    Returns the resulting history table with chart weeks.
    """
    store = chart_store(spark, new_workdir(spark, "rollover"))
    setup_tables(store)
    import_chart_tables(
        store, read_table(spark, data_dir, "chart_current"), read_table(spark, data_dir, "chart_history")
    )
    rollover(store)
    rollover(store)
    if store.count("chart_current"):
        raise RuntimeError("current table not empty after rollover")
    return history_rows(store)


def table_setup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after setup over existing tables and after resetting the current table.

    Also truncates a table that does not exist, which must not fail.
    """
    store = chart_store(spark, new_workdir(spark, "setup"))
    import_chart_tables(
        store, read_table(spark, data_dir, "chart_current"), read_table(spark, data_dir, "chart_history")
    )
    setup_tables(store)
    after_setup = {name: store.count(name) for name in CHART_TABLES}
    setup_tables(store, reset={"chart_current"})
    after_reset = {name: store.count(name) for name in CHART_TABLES}
    store.layouts["missing_table"] = store.layouts["chart_current"]
    store.truncate("missing_table")
    rows = [(name, after_setup[name], after_reset[name]) for name in CHART_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_after_setup bigint, rows_after_reset bigint")


def transform_new_loads(store: TableStore, run_time: _dt.datetime, consume=None) -> None:
    """Transform every loaded but untransformed load into the current table and archive it.

    A run first logs its loads under a unique run id and marks them done at
    the end.  A run that was cut short is done again under its own id, which
    replaces what it had written, in the current table and in history.
    """
    log = store.read("transform_log")
    new = cut_lineage(loaded_ids(store).join(log.select("load_id"), "load_id", "left_anti"))
    if not new.isEmpty():
        run = new.select("load_id", audit.timestamp_literal(run_time).alias("run_time"), F.lit(False).alias("done"))
        store.replace_partitions("transform_log", run.withColumn("run_id", F.lit(uuid.uuid4().hex)))
    open_runs = store.read("transform_log").where(~F.col("done")).select("run_id", "run_time").distinct().collect()
    for run_id, started in open_runs:  # this run, and any that stopped midway
        loads = cut_lineage(store.read("transform_log").where(F.col("run_id") == run_id))
        raw = store.read("raw_tracks").join(loads.select("load_id"), "load_id", "left_semi")
        store.replace_partitions("chart_current", chart_rows(raw, started).withColumn("run_id", F.lit(run_id)))
        rollover(store, consume)
        store.replace_partitions("transform_log", loads.withColumn("done", F.lit(True)))


def refresh_week(
    store: TableStore, files: DataFrame, run_time: _dt.datetime = None, on_error: str = "skip", consume=None
) -> None:
    """One weekly run: load new files, transform what is new, roll the week into history.

    ``consume()`` runs before the current table is emptied (see :func:`rollover`).
    """
    run_time = run_time or audit.run_timestamp()
    setup_tables(store)
    load_files(store, files, on_error=on_error, load_time=run_time)
    transform_new_loads(store, run_time, consume)
    rollover(store, consume)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole weekly flow over landed files and existing chart tables; returns the history table."""
    store = chart_store(spark, new_workdir(spark, "refresh"))
    setup_tables(store)
    import_chart_tables(
        store, read_table(spark, data_dir, "chart_current"), read_table(spark, data_dir, "chart_history")
    )
    refresh_week(store, read_table(spark, data_dir, "stage_files"))
    return history_rows(store)
