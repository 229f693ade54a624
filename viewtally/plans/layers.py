"""The stored layers: raw lines (bronze), clean events and rejects (silver), four summaries (gold).

A store is a folder to which every run only adds files, under a version of its own. A run's last step renames one folder into
``commits``; readers take published versions alone, so this switches all tables at once, and a run that fails changes none::

    <store>/<bronze, silver or a gold table>/version=<id>/...
    <store>/commits/<id>/replaced    (data files whose rows this version holds instead)
    <store>/commits/<id>/contents    (rows and checksums that this version added to each table)

The catalog's tables are views that apply these rules whenever they are read.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewtally.operators.cleaning import CLEAN, CLEAN_COLUMNS, EVENT_COLUMNS, REJECT_COLUMNS, REJECT_REASONS, classify_lines
from viewtally.operators.silver import REJECTS_TABLE, SILVER_DDL, VIEWS_TABLE, write_silver
from viewtally.plans import inputs
from viewtally.plans.jobs import SUMMARY_DDL, summaries_from_events
from viewtally.session import new_run_id, output_root, utc_run_timestamp
from viewtally.sources import sinks
from viewtally.sources.view_log import VIEW_LOG_COLUMNS

LINES_TABLE = "bronze_view_lines"
# Table -> (layer, folder in the store, columns).
TABLES = {
    LINES_TABLE: ("bronze", "bronze", VIEW_LOG_COLUMNS),
    VIEWS_TABLE: ("silver", "silver", CLEAN_COLUMNS),
    REJECTS_TABLE: ("silver", "silver", REJECT_COLUMNS),
} | {f"gold_{name}": ("gold", f"gold_{name}", tuple(field.split()[0] for field in ddl.split(", "))) for name, ddl in SUMMARY_DDL.items()}
CONTENTS_DDL = "table_name STRING, n_rows BIGINT, sum1 DECIMAL(38,0), sum2 DECIMAL(38,0)"

# Versions this process wrote: only their files may be removed here.
_own_versions: set[str] = set()


def _new_version() -> str:
    version = f"v{new_run_id()}"
    _own_versions.add(version)
    return version


# ---------------------------------------------------------------- reading


def _rows_sql(store: str, table: str, columns: str) -> str:
    """SQL for a table's published rows; gold tables are written whole by every version, so the newest one counts."""
    layer, folder, _ = TABLES[table]
    rows = f"SELECT {columns} FROM parquet.`{store}/{folder}` AS t"
    if layer == "gold":
        return f"{rows} WHERE version = (SELECT max(version) FROM parquet.`{store}/commits/*/contents`)"
    return (f"{rows} WHERE table_name = '{table}' AND version IN (SELECT version FROM parquet.`{store}/commits/*/contents`) "
            f"AND NOT EXISTS (SELECT 1 FROM parquet.`{store}/commits/*/replaced` AS r WHERE r.path = t._metadata.file_path)")


def read_layer(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A stored table as its newest published version has it."""
    return spark.sql(_rows_sql(store, table, ", ".join(TABLES[table][2])))


def publish_views(spark: SparkSession, store: str) -> None:
    """Let the catalog's names lead to this store; a table of the same name from elsewhere is kept under another name."""
    for table in TABLES:
        if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
            spark.sql(f"ALTER TABLE {table} RENAME TO {table}_{new_run_id().replace('-', '_')}")
        spark.sql(f"CREATE OR REPLACE VIEW {table} AS {_rows_sql(store, table, ', '.join(TABLES[table][2]))}")


# ---------------------------------------------------------------- checksums


def content(columns: Collection[str], counted: Column | None = None) -> list[Column]:
    """Aggregates that identify a set of rows whatever their order: their number and two sums of row hashes.

    Hashes skip nulls, so whether each value is null is hashed too. ``counted`` limits the rows.
    """
    counted = F.lit(True) if counted is None else counted
    values = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    sums = [F.sum(F.when(counted, F.xxhash64(F.lit(seed), *values)).cast("decimal(20,0)")) for seed in (1, 2)]
    return [F.count(F.when(counted, 1)).alias("n_rows"), *[F.coalesce(s, F.lit(0)).cast("decimal(38,0)").alias(f"sum{i}") for i, s in enumerate(sums, 1)]]


def _observed(df: DataFrame, tables: dict[str, Column | None]) -> tuple[DataFrame, Observation]:
    """``df`` with the content of each of its ``tables`` observed while it is written."""
    metrics = [c.alias(f"{table}.{name}") for table, counted in tables.items()
               for name, c in zip(("n_rows", "sum1", "sum2"), content(TABLES[table][2], counted))]
    observation = Observation()
    return df.observe(observation, *metrics), observation


def _contents(observation: Observation) -> list[tuple]:
    found = observation.get
    return [(table, *(found[f"{table}.{name}"] for name in ("n_rows", "sum1", "sum2"))) for table in dict.fromkeys(k.split(".")[0] for k in found)]


def check_contents(spark: SparkSession, store: str) -> DataFrame:
    """(layer, table_name, n_rows, ok) per stored table: whether it holds exactly the rows that were written to it.

    Only checksums kept since then are compared, not a second copy. A changed, missing, added or repeated row makes ``ok`` false.
    """
    found = reduce(DataFrame.unionByName, [
        read_layer(spark, store, table).agg(*content(columns)).select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "*")
        for table, (layer, _, columns) in TABLES.items()])
    kept = spark.read.parquet(f"{store}/commits/*/contents")
    is_old_gold = F.col("table_name").startswith("gold_") & (F.col("version") < F.lit(kept.agg(F.max("version")).first()[0]))
    written = kept.where(~is_old_gold).groupBy("table_name").agg(*[F.sum(c).alias(f"written_{c}") for c in ("n_rows", "sum1", "sum2")])
    same = [F.col(c) == F.col(f"written_{c}") for c in ("n_rows", "sum1", "sum2")]
    return found.join(F.broadcast(written), "table_name", "left").select(
        "layer", "table_name", "n_rows", F.coalesce(same[0] & same[1] & same[2], F.lit(False)).alias("ok"))


# ---------------------------------------------------------------- writing


def _write_gold(spark: SparkSession, store: str, version: str, events: DataFrame, processed_ts: str | None) -> list[tuple]:
    contents = []
    for name, df in summaries_from_events(events.select(*EVENT_COLUMNS), processed_ts or utc_run_timestamp()).items():
        observed, observation = _observed(df, {f"gold_{name}": None})
        observed.write.parquet(f"{store}/gold_{name}/version={version}")
        contents += _contents(observation)
    return contents


def _publish(spark: SparkSession, store: str, version: str, contents: list[tuple], replaced: DataFrame) -> None:
    """Make a version count, by one rename."""
    staged = f"{store}/unpublished/{version}"
    spark.createDataFrame(contents, CONTENTS_DDL).withColumn("version", F.lit(version)).coalesce(1).write.parquet(f"{staged}/contents")
    replaced.write.parquet(f"{staged}/replaced")
    sinks.rename_folder(spark, staged, f"{store}/commits/{version}")


def build_layers(spark: SparkSession, lines: DataFrame, store: str, processed_ts: str | None = None) -> str:
    """Store the log's lines and all that is computed from them as a new ``store``; each layer is built from the stored one below it."""
    version = _new_version()
    observed, bronze_content = _observed(lines.select(*VIEW_LOG_COLUMNS), {LINES_TABLE: None})
    observed.write.parquet(f"{store}/bronze/version={version}/table_name={LINES_TABLE}")
    bronze = spark.read.schema(lines.select(*VIEW_LOG_COLUMNS).schema).parquet(f"{store}/bronze/version={version}/table_name={LINES_TABLE}")
    outcome = F.col("outcome")
    classified = classify_lines(bronze).withColumn("reject_reason", outcome)
    classified, silver_content = _observed(classified, {VIEWS_TABLE: outcome == CLEAN, REJECTS_TABLE: outcome.isin(*REJECT_REASONS)})
    _write_silver_tables(spark, lambda folder: write_silver(classified, folder), f"{store}/silver/version={version}")
    events = spark.read.schema(SILVER_DDL).parquet(f"{store}/silver/version={version}/table_name={VIEWS_TABLE}")
    gold = _write_gold(spark, store, version, events, processed_ts)
    _publish(spark, store, version, [*_contents(bronze_content), *_contents(silver_content), *gold], spark.createDataFrame([], "path STRING"))
    publish_views(spark, store)
    return version


def _write_silver_tables(spark: SparkSession, write, folder: str) -> None:
    """Write both silver tables; an empty file makes sure that a table without rows can be read too."""
    write(folder)
    for table in (VIEWS_TABLE, REJECTS_TABLE):
        spark.createDataFrame([], SILVER_DDL).write.mode("append").parquet(f"{folder}/table_name={table}")


def medallion_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from a data folder's view log; returns the rows of each stored table."""
    store = sinks.run_folder(output_root(spark), "medallion", new_run_id())
    build_layers(spark, inputs.view_log(spark, data_dir), store)
    return check_contents(spark, store).drop("ok")


# ---------------------------------------------------------------- erasing viewers

FEW_IDS = 20
# Erased lines are looked up by file and block of this many lines; a block's list holds two bytes for each.
BLOCK_LINES = 4096
MAX_BROADCAST_BLOCKS, MAX_BROADCAST_LINES = 500_000, 20_000_000


def names_any(text: Column, user_ids: Collection[str]) -> Column:
    """Whether a text holds one of the ids, in either case, with no ASCII letter or digit directly before or after it."""
    if not all(user_ids):
        raise ValueError("an empty id cannot be erased: it names no one")
    words = sorted({i.lower() for i in user_ids if re.fullmatch("[0-9A-Za-z]+", i)})
    others = sorted(re.escape(i) for i in user_ids if not re.fullmatch("[0-9A-Za-z]+", i))
    found = F.lit(False)
    if words:
        found = F.exists(F.regexp_extract_all(text, F.lit("[0-9A-Za-z]+"), 0), lambda word: F.lower(word).isin(words))
        if len(words) <= FEW_IDS:  # hardly any line holds one of them: only those lines are taken apart
            found = reduce(Column.__or__, [F.lower(text).contains(word) for word in words]) & found
    if others:
        found = found | text.rlike(f"(?i)(?<![0-9A-Za-z])(?:{'|'.join(others)})(?![0-9A-Za-z])")
    return F.coalesce(found, F.lit(False))


@dataclass(frozen=True)
class Erasure:
    """What an erasure did: the version it published (None if no line named the viewers), and files left for the operator to delete."""

    version: str | None
    left_behind: list[str]


def erase_viewers(spark: SparkSession, store: str, user_ids: Collection[str], processed_ts: str | None = None) -> Erasure:
    """Erase every stored line that names one of ``user_ids``, with all that came of it, and rebuild the summaries.

    Only data files that hold such lines are written anew. All tables switch together at the end, so a run that fails leaves them
    as they were. Then the replaced files are deleted, if this process wrote them; others are returned, for the operator to delete.
    """
    version = _new_version()
    with_path = {t: spark.sql(_rows_sql(store, t, f"{', '.join(TABLES[t][2])}, t._metadata.file_path AS path")) for t in (LINES_TABLE, VIEWS_TABLE, REJECTS_TABLE)}
    named = names_any(F.col("line"), user_ids)
    erased = sinks.stored(with_path[LINES_TABLE].where(named).select("file_name", "line_no", "path"))
    if erased.isEmpty():
        return Erasure(None, [])
    blocks = _line_blocks(erased)
    marked = {LINES_TABLE: with_path[LINES_TABLE].withColumn("gone", named), VIEWS_TABLE: _mark_lines(with_path[VIEWS_TABLE], blocks),
              REJECTS_TABLE: with_path[REJECTS_TABLE].withColumn("gone", named)}
    replaced = sinks.stored(reduce(DataFrame.union, [erased.select("path"), *[marked[t].where("gone").select("path") for t in (VIEWS_TABLE, REJECTS_TABLE)]]).distinct())
    # As literals, the paths decide which files are opened at all.
    in_replaced = F.col("path").isin([row["path"] for row in replaced.collect()])
    contents = []
    for table, df in marked.items():
        # What the replaced files held is taken off the table's checksum, what is written instead is added.
        touched, held = _observed(df.where(in_replaced), {table: None})
        left, kept = _observed(touched.where("NOT gone").select(*TABLES[table][2]), {table: None})
        left.write.parquet(f"{store}/{TABLES[table][1]}/version={version}/table_name={table}")
        contents += [(name, *(-value for value in values)) for name, *values in _contents(held)] + _contents(kept)
    rewritten = spark.read.schema(SILVER_DDL).parquet(f"{store}/silver/version={version}/table_name={VIEWS_TABLE}")
    untouched = with_path[VIEWS_TABLE].where(~in_replaced)
    contents += _write_gold(spark, store, version, untouched.select(*EVENT_COLUMNS).union(rewritten.select(*EVENT_COLUMNS)), processed_ts)
    _publish(spark, store, version, contents, replaced)
    return Erasure(version, _remove_replaced(spark, store, version))


def _line_blocks(places: DataFrame) -> DataFrame:
    """(file_name, block, offsets) of lines given by file_name and line_no, broadcast unless there are very many."""
    offset = F.pmod("line_no", F.lit(BLOCK_LINES)).cast("smallint")
    blocks = sinks.stored(places.groupBy("file_name", F.floor(F.col("line_no") / BLOCK_LINES).alias("block")).agg(F.collect_set(offset).alias("offsets")))
    n_blocks, n_lines = blocks.agg(F.count("*"), F.sum(F.size("offsets"))).first()
    return F.broadcast(blocks) if n_blocks <= MAX_BROADCAST_BLOCKS and n_lines <= MAX_BROADCAST_LINES else blocks


def _mark_lines(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with ``gone``: whether the blocks hold the row's line. Large tables are not shuffled for it."""
    offset = F.pmod("line_no", F.lit(BLOCK_LINES)).cast("smallint")
    placed = rows.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    return placed.join(blocks, ["file_name", "block"], "left").withColumn(
        "gone", F.coalesce(F.array_contains("offsets", offset), F.lit(False))).drop("block", "offsets")


def _remove_replaced(spark: SparkSession, store: str, newest: str) -> list[str]:
    """Delete replaced data files and older summaries that this process wrote; returns those that others did."""
    files = [row["path"] for row in spark.read.parquet(f"{store}/commits/{newest}/replaced").collect()]
    summaries = [f"{store}/{folder}/{name}" for layer, folder, _ in TABLES.values() if layer == "gold"
                 for name in sinks.list_names(spark, f"{store}/{folder}") if name.startswith("version=") and name != f"version={newest}"]
    left_behind = []
    for path in files + summaries:
        if re.search("/version=([^/]+)", path)[1] in _own_versions:
            sinks.remove(spark, path)
        else:
            left_behind.append(path)
    return left_behind
