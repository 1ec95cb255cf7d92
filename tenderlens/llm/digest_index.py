"""Exact deduplication against a persistent index of text digests, using only Spark SQL.

The index is a Parquet table bucketed and sorted by SHA-256 digest. Each new batch is reduced to
one row per digest and anti-joined with the index, and the new digests are appended. The index is
never shuffled. Flagging duplicates does not shuffle the texts; returning the deduplicated rows
shuffles them once.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.rows import deduplicate_by_keys, get_shuffle_partitions
from tenderlens.operators.combine import lookup
from tenderlens.sources.files import HadoopFileSystem
from tenderlens.sources.scratch import materialize


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


class DigestIndex:
    """Maps the digest of every ingested text to the ID of its canonical document.

    The index persists across sessions and supports one writer at a time. ``buckets`` applies only
    when creating a new index; it defaults to the session's shuffle partition count.
    """

    def __init__(self, spark: SparkSession, index_dir: str, buckets: int | None = None):
        fs = HadoopFileSystem(spark)
        marker_path = f"{index_dir}/_buckets"
        if not fs.exists(marker_path):
            fs.create(marker_path, str(buckets or get_shuffle_partitions(spark)))
        self.spark = spark
        self.buckets = int(fs.read_text(marker_path))
        self.table = f"digests_{self.buckets}_{hashlib.sha256(index_dir.encode()).hexdigest()[:16]}"
        location = index_dir.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{location}'"""
        )
        spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not indexed, using a bucketed sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def admit(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index a batch's new digests and return the deduplication result for each document.

        The columns are ``doc_id``, ``digest``, ``keep_id``, ``kept`` and ``group_size``, the
        number of identical texts in this batch. A text indexed by an earlier batch keeps its
        canonical document; among new duplicates, the largest ID is kept. This is idempotent:
        rerunning a batch, such as after a crash, adds nothing and returns the same results.

        Texts of any length are compared in full without normalization, and null text is treated
        as empty. Rows with the same ID and text count as one document, a null ID ranks lowest,
        an empty batch returns no rows, and other columns are ignored.
        """
        doc_id = docs[id_col].cast("long").alias("doc_id")
        digests = docs.select(doc_id, text_digest(docs[text_col]).alias("digest"))
        digests = materialize(digests.distinct(), "digests")
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize so the anti-join is not pushed below the aggregation and run on every duplicate.
        groups = materialize(groups, "digest-groups")
        # Materialize before appending so a retried task cannot read its own batch from the index.
        self._append(materialize(self.unseen(groups.drop("group_size")), "new-digests"))

        canonical_ids = groups.drop("keep_id").join(
            self.entries().hint("merge"), "digest"
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        results = lookup(digests, canonical_ids, "digest")
        return results.select("doc_id", "digest", "keep_id", is_canonical, "group_size")

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index a batch and return its canonical documents, one row each, with all columns."""
        canonical_keys = (
            self.admit(docs, id_col, text_col).filter("kept").select("digest", "doc_id")
        )
        return deduplicate_by_keys(
            docs,
            [text_digest(docs[text_col]), docs[id_col].cast("long")],
            canonical_keys,
        )

    def compacted(self, output_dir: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index with one file per bucket, to compact small files or add buckets."""
        new_index = DigestIndex(self.spark, output_dir, buckets or self.buckets)
        new_index._append(new_index.unseen(self.entries()))
        return new_index

    def _append(self, entries: DataFrame) -> None:
        bucketed_df = entries.select("digest", "keep_id").repartition(
            self.buckets, "digest"
        )
        bucketed_df.write.insertInto(self.table)
