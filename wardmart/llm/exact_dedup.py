"""Exact deduplication of incoming documents, using stateful streaming with built-in operators only.

The stream keeps one entry per SHA-256 digest in RocksDB, with no expiry. The entry identifies the
first document seen with that digest (the ``witness`` column) by id and by locator: a file path and
row index. Any later document with the same digest is a candidate duplicate. Both texts are then
fetched through their locators and compared byte by byte, so the state stores no text and a hash
collision cannot merge different documents.

Each micro-batch appends its documents to a ledger, from which the results are derived. Source
files must stay in place for as long as the stream may be restarted.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    raise_error,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wardmart.llm.frames import (
    ScratchSpace,
    select_id_and_text,
    materialize,
    only,
    settings,
)
from wardmart.operators.joins import join_lookup
from wardmart.sources.files import Folder
from wardmart.sources.literals import create_literal_df

_DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_LEDGER_SCHEMA = (
    "doc_id bigint, digest string, witness_id bigint, differing_text string"
)
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each batch's changes, and share one memory budget across an executor's state stores.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class DedupStream:
    """Deduplicates the Parquet files at ``source``, storing its state and ledger under ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        location: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._digest = digest
        self._state = f"{location}/state"
        self._ledger = Folder(spark, f"{location}/ledger")

    def start(
        self, files_per_batch: int | None = None, interval: str | None = None
    ) -> StreamingQuery:
        """Start ingesting new files. The query stops once caught up, unless a trigger ``interval`` is given."""
        reader = self._spark.readStream.schema(_DOCUMENTS_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream accepts a directory or a glob but not a single file; this glob matches either.
        parent, slash, name = self._source.rstrip("/").rpartition("/")
        incoming_df = self._digested(reader.parquet(f"{parent}{slash}{{{name}}}"))
        # A replayed micro-batch keeps its timestamp, so the first-seen document never changes.
        incoming_df = incoming_df.withColumns(
            {"seen": current_timestamp(), "arrived_in": col("file")}
        )
        first_seen = F.min(struct("seen", "doc_id", "row", "file")).alias("witness")
        # The per-file grouping set identifies the input files of each micro-batch.
        updates_df = incoming_df.groupingSets(
            [["digest"], ["arrived_in"]], "digest", "arrived_in"
        ).agg(first_seen)
        writer = (
            updates_df.writeStream.outputMode("update")
            .foreachBatch(self._record)
            .option("checkpointLocation", self._state)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with settings(self._spark, _ROCKSDB_STATE_STORE_CONF):
            return writer.start()

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row ingested so far.

        Among identical texts, the largest ``doc_id`` is kept, regardless of arrival order.
        """
        paths = [
            self._ledger.locate(self._ledger.read_text(name))
            for name in self._ledger.names("batch-*")
        ]
        reader = self._spark.read.schema(_LEDGER_SCHEMA)
        ledger_df = (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self._spark, _LEDGER_SCHEMA)
        )
        dedup_key = ["witness_id", "digest", "variant"]
        ledger_df = ledger_df.withColumn("variant", struct("differing_text"))
        groups_df = ledger_df.groupBy(dedup_key).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        return join_lookup(ledger_df, groups_df, dedup_key, "inner").selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )

    def _record(self, updates_df: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's candidate duplicates and append it to the ledger, unless already committed."""
        with ScratchSpace(self._spark) as scratch:
            # State is only committed when the batch is consumed, so even a replayed batch must be read.
            updates_df = scratch.stage(updates_df)
            if self._ledger.has(f"batch-{batch_id}"):
                return
            incoming_df = self._digested(
                self._read(updates_df.where("digest IS NULL").select("arrived_in"))
            )
            prefix = xxhash64("digest")
            first_seen_df = updates_df.where("digest IS NOT NULL").select(
                "digest", "witness", prefix.alias("prefix")
            )
            joined_df = join_lookup(
                incoming_df.withColumn("prefix", prefix),
                first_seen_df,
                ["prefix", "digest"],
                "inner",
            )
            joined_df = scratch.stage(joined_df)
            candidates_df = joined_df.where(
                "row != witness.row OR file != witness.file"
            )
            ledger_df = joined_df.join(
                self._collisions(candidates_df, scratch), ["row", "file"], "left"
            )
            ledger_df = ledger_df.selectExpr(
                "doc_id", "digest", "witness.doc_id AS witness_id", "differing_text"
            )
            # A part is only visible once a commit marker references it, so partial writes are harmless.
            part_name = uuid4().hex
            ledger_df.write.parquet(self._ledger.locate(part_name))
            self._ledger.create_text(f"batch-{batch_id}", part_name)

    def _collisions(self, candidates_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return the locator and ``differing_text`` of each candidate that differs from the first-seen text."""
        candidates_df = candidates_df.selectExpr(
            "row", "file", "witness.row AS witness_row", "witness.file AS witness_file"
        )
        locators_df = candidates_df.selectExpr(
            "stack(2, row, file, witness_row, witness_file) AS (row, file)"
        ).distinct()
        source_df = _with_row_locators(self._read(locators_df.select("file"))).drop(
            "doc_id"
        )
        texts_df = scratch.stage(
            source_df.join(locators_df, ["row", "file"], "left_semi")
        )
        pairs_df = join_lookup(
            candidates_df.join(texts_df, ["row", "file"]),
            texts_df.withColumnRenamed("text", "witness_text"),
            {"witness_row": "row", "witness_file": "file"},
        )
        is_missing = col("witness_text").isNull()
        differs = when(is_missing, raise_error("a source file has changed")).otherwise(
            expr("text != witness_text")
        )
        return pairs_df.where(differs).selectExpr(
            "row", "file", "text AS differing_text"
        )

    def _digested(self, docs_df: DataFrame) -> DataFrame:
        digest = self._digest(col("text")).alias("digest")
        return _with_row_locators(docs_df).select("doc_id", "row", "file", digest)

    def _read(self, files_df: DataFrame) -> DataFrame:
        """Read the documents in the given files. Paths are collected to the driver, as for any Spark scan."""
        paths = [unquote(row[0]) for row in files_df.distinct().collect()]
        reader = self._spark.read.schema(_DOCUMENTS_SCHEMA)
        return (
            reader.parquet(*paths)
            if paths
            else reader.parquet(self._source).where("false")
        )


def _with_row_locators(docs_df: DataFrame) -> DataFrame:
    return docs_df.where("doc_id IS NOT NULL").selectExpr(
        "doc_id",
        "coalesce(text, '') AS text",
        "_metadata.row_index AS row",
        "_metadata.file_path AS file",
    )


def find_exact_duplicates_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Stream a Parquet file or directory with fresh state and return :meth:`DedupStream.verdicts`.

    Null text is treated as empty; no other normalization is applied. Rows with a null id are dropped.
    Rows that share an id each count towards ``group_size`` and get the same result if their texts
    are equal. Other columns are ignored.
    """
    with ScratchSpace(spark) as scratch:
        stream = DedupStream(spark, source, scratch.new_path())
        stream.start().awaitTermination()
        return materialize(stream.verdicts())


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Run :func:`find_exact_duplicates_in_files` on a DataFrame, staging it as Parquet to get row locators."""
    with ScratchSpace(docs_df.sparkSession) as scratch:
        source = scratch.new_path()
        select_id_and_text(docs_df).write.parquet(source)
        return find_exact_duplicates_in_files(docs_df.sparkSession, source)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs_df`` by text, keeping a single row with the largest ``doc_id`` for each."""
    return only(docs_df, find_exact_duplicates(docs_df).where("kept")).dropDuplicates(
        ["doc_id"]
    )
