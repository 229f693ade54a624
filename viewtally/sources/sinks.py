"""File sinks: JSON Lines summary shards, CSV logs, text reports and run folders.

Every write goes to a folder this run creates (``<root>/<dataset>/<run_id>``),
so a failed run never damages what earlier runs wrote.  A run is published by
writing a small completion marker last; readers take the newest run that has
one.  Earlier run folders stay in place for rollback; retention is left to the
operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.session import checkpoint_root, new_run_id
from viewtally.sources.summary_shards import SHARD_PREFIX

COMPLETE_MARKER = "_COMPLETE"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written under the shared checkpoint folder and read back: later steps don't repeat its work, nor do lost executors."""
    path = f"{checkpoint_root(df.sparkSession)}/tables/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in ``folder`` and below."""
    fs, hpath = _fs_and_path(spark, folder)
    return int(fs.getContentSummary(hpath).getLength())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and its parents) if it does not exist yet."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Callers make sure that this process wrote it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path)) if ":/" in path else jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def rename_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder this run just wrote to its final name (one rename, atomic on HDFS-like stores)."""
    fs, src_path = _fs_and_path(spark, src)
    jvm = spark.sparkContext._jvm
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {src} to {dst}")


def run_folder(root: str, dataset: str, run_id: str) -> str:
    """The folder one run of ``dataset`` writes into."""
    return f"{root}/{dataset}/{run_id}"


def mark_complete(spark: SparkSession, folder: str, run_id: str) -> None:
    """Write the completion marker of a run folder; call it after every output of the run is written."""
    spark.range(1).select(F.lit(run_id).alias("value")).coalesce(1).write.mode("errorifexists").text(
        f"{folder}/{COMPLETE_MARKER}"
    )


def latest_complete_run(spark: SparkSession, root: str, dataset: str) -> str | None:
    """Folder of the newest complete run of ``dataset``, or None when no run has completed."""
    base = f"{root}/{dataset}"
    for name in reversed(list_names(spark, base)):
        if path_exists(spark, f"{base}/{name}/{COMPLETE_MARKER}/_SUCCESS"):
            return f"{base}/{name}"
    return None


def point_table(df: DataFrame, name: str, folder: str, source: str = "parquet") -> None:
    """Let catalog table ``name`` read ``df``'s columns from ``folder``; the files of an earlier table stay in place.

    An earlier table with other columns is kept under another name.
    """
    spark = df.sparkSession
    make_folder(spark, folder)
    table = f"`{spark.catalog.currentDatabase()}`.`{name}`"
    exists = spark.catalog.tableExists(table)
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in df.schema]:
        spark.sql(f"ALTER TABLE {table} RENAME TO `{spark.catalog.currentDatabase()}`.`{name}_{new_run_id().replace('-', '_')}`")
        exists = False
    if exists:
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    else:
        spark.catalog.createTable(table, folder, source, df.schema)


def publish_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Store all ``tables`` as Parquet in ``folder``, then let the catalog's tables of these names lead there; returns them read back."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    stored = {name: df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in tables.items()}
    for name, df in stored.items():
        point_table(df, name, f"{folder}/{name}")
    return stored


def _rename_file(fs, src, dst) -> None:
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {src} to {dst}")


def rename_parts(spark: SparkSession, folder: str, extension: str, stem: str) -> list[str]:
    """Give the part files Spark wrote in ``folder`` shard names ``<stem>-NNNNN-of-MMMMM<extension>``.

    Only files this run just wrote are renamed, inside their own folder.
    """
    fs, hpath = _fs_and_path(spark, folder)
    parts = sorted(
        str(s.getPath().getName()) for s in fs.listStatus(hpath)
        if str(s.getPath().getName()).startswith("part-") and str(s.getPath().getName()).endswith(extension)
    )
    names = []
    jvm = spark.sparkContext._jvm
    for i, part in enumerate(parts):
        name = f"{stem}-{i:05d}-of-{len(parts):05d}{extension}"
        _rename_file(fs, jvm.org.apache.hadoop.fs.Path(f"{folder}/{part}"), jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"))
        names.append(name)
    return names


def write_json_lines(df: DataFrame, folder: str, stem: str | None = None) -> None:
    """Write ``df`` as JSON Lines (one object per row, every column as a key, nulls included).

    With ``stem`` the part files are renamed to shard names ``<stem>-NNNNN-of-MMMMM.json``.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    if stem:
        rename_parts(df.sparkSession, folder, ".json", stem)


def write_summary_shards(df: DataFrame, folder: str, run_tag: str) -> None:
    """Write show-day rows as ``viewership_summary-<run_tag>-NNNNN-of-MMMMM.json`` shards."""
    write_json_lines(df, folder, stem=f"{SHARD_PREFIX}{run_tag}".rstrip("-"))


def write_csv_log(df: DataFrame, folder: str) -> None:
    """Write rows as headed CSV files: fields with commas or quotes are quoted, quotes doubled, no trimming."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def write_text_file(lines: DataFrame, folder: str, file_name: str) -> str:
    """Write the ``line`` column (ordered by ``line_no``) as one UTF-8 text file named ``file_name``.

    Meant for short outputs such as a report: the rows are gathered into a
    single task to keep their order in one file.
    """
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(folder)
    spark = lines.sparkSession
    fs, hpath = _fs_and_path(spark, folder)
    jvm = spark.sparkContext._jvm
    for s in fs.listStatus(hpath):
        name = str(s.getPath().getName())
        if name.startswith("part-"):
            _rename_file(fs, s.getPath(), jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_name}"))
    return f"{folder}/{file_name}"
