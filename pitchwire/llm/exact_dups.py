"""Exact duplicates by a stateful stream.

The documents pass through a stream whose keyed state lives in RocksDB on
disk and never expires. It holds, per digest of a normalised text, the
smallest document id seen, where that row lies (file and row number) and the
number of rows. A digest that was met more than once is only a hit: the full
texts are then compared with the row that the state points at.

With a state folder of the caller's, the next run reads only files that are new
in the table and compares them with all that came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchwire.session import fresh_dir, is_dir, materialize
from pitchwire.sources.tables import table_path

_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Else every partition's store reserves disk that it never fills.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as empty. The
    pattern passes over single spaces, which stay as they are."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def _located(docs: DataFrame) -> DataFrame:
    where = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), where.alias("place"), normalised(F.col("text")).alias("text"))


def text_groups(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """Run the stream over the Parquet files at ``path`` (a folder or one
    file) and return its state: ``digest, first (doc_id, place), n``. It goes on
    from what an earlier run left in ``state_dir``."""
    read = spark.readStream.schema("doc_id long, text string")
    folder, _, name = path.rstrip("/").rpartition("/")
    files = read.parquet(path) if is_dir(spark, path) else read.option("pathGlobFilter", name).parquet(folder)
    # Null ids sort after all others, so a group keeps a row that has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place"))
    state = _located(files).groupBy(F.sha2("text", 256).alias("digest")).agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
    work = state_dir or fresh_dir(spark, "text-groups")
    before = {k: spark.conf.get(k, None) for k in _STATE}

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/changed/batch={batch}")

    try:
        for k, v in _STATE.items():
            spark.conf.set(k, v)
        run = state.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{work}/checkpoint")
        run.trigger(availableNow=True).start().awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    schema = "digest string, first struct<no_id boolean, doc_id long, place struct<file string, row long>>, n long, batch int"
    changed = spark.read.schema(schema).parquet(f"{work}/changed") if is_dir(spark, f"{work}/changed") else spark.createDataFrame([], schema)
    # Each batch stores the groups it changed; the last word on a group counts.
    latest = F.max_by(F.struct("first", "n"), "batch").alias("s")
    return changed.groupBy("digest").agg(latest).select("digest", "s.first", "s.n")


def exact_duplicates(spark: SparkSession, path: str, state_dir: str | None = None) -> DataFrame:
    """One row per document of the Parquet table at ``path``: ``doc_id,
    keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after every run of white space
    becomes one space; null counts as empty. Of equal texts the row with the
    smallest ``doc_id`` stays, of rows that repeat an id the first one. Rows
    without an id stay only where no equal text has one. Should a text share
    a digest but not its bytes with the row that stays, it stays as well.
    Other columns are not read; an empty table gives no rows.

    ``state_dir``, a shared folder that belongs to this table alone, keeps the
    state for later runs; files may be added to the table between them, not
    changed or taken away.
    """
    docs = _located(spark.read.parquet(path)).withColumn("digest", F.sha2("text", 256))
    groups = text_groups(spark, path, state_dir).withColumn("keep_id", F.col("first.doc_id"))
    out = ["doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")]
    alone = docs.drop("text").join(groups.where("n = 1"), "digest").withColumns({"group_size": F.col("n"), "kept": F.lit(True)})
    # Only groups of several rows need their texts, each to be compared with
    # the text that stays; a join by digest alone lets large groups be split.
    hits = materialize(docs.join(groups.where("n > 1"), "digest").withColumn("stays", F.col("place") == F.col("first.place")), "hits")
    stay = hits.where("stays").select("digest", F.col("text").alias("first_text"))
    hits = hits.join(stay, "digest").withColumn("same", F.col("text") == F.col("first_text"))
    hits = hits.withColumns(
        {
            "kept": F.col("stays") | ~F.col("same"),
            "keep_id": F.when(F.col("same"), F.col("keep_id")).otherwise(F.col("doc_id")),
            "group_size": F.when(F.col("same"), F.col("n")).otherwise(F.lit(1).cast("long")),
        }
    )
    return alone.select(*out).unionByName(hits.select(*out))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the documents, and the row that stays."""
    return exact_duplicates(spark, table_path(tables_dir, "documents"))
