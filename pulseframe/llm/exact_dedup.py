"""Exact duplicate texts through an extendible-hash index on shared files.

Every document gets an index entry: a 64-bit key of its normalised text, its id and its digest. A
directory over the leading key bits sends entries to buckets. It starts as one bucket and doubles
where a bucket holds too many rows, so buckets stay small except where one key alone fills them. The
index is written in the order of buckets and keys, so each of its files holds a range of keys. The task
that reads a range counts the entries of each key in it; a key with very many copies lies in several
files, whose counts are added up. Keys that occur once are settled by the index alone. Keys that occur
more often form chains: only there are the texts themselves read again and compared, byte by byte, by
grouping on them. Texts outside of chains are not shuffled.

Texts are equal if they are identical once each run of white space (space, \\x09 to \\x0D) is one
space; null counts as empty, and texts of any length are compared whole. Exactly one row of each group of
equal texts stays: the one with the smallest document id, and among rows that repeat this id one of
them. A null id stays only if no copy has an id. Row numbers are stored before they are used, so they
hold however often the input is read. Further columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseframe.llm.frequent import cannot_match, may_match
from pulseframe.llm.shared import Intermediates, read_table

MOST_BITS = 16
BUCKET_ROWS = 100_000


def normalised(text: str = "text") -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def directory(entries: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The bucket of each slot, a slot being the first 16 bits of a key: at most 65,536 rows.

    A bucket is named by its depth and leading bits. It is the largest one around the slot that
    holds no more than ``bucket_rows`` entries, or the slot itself if even that holds more.
    """
    slots = entries.groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))).alias("depth"))
    levels = levels.withColumn("bits", F.expr(f"shiftright(slot, {MOST_BITS} - depth)"))
    sizes = levels.groupBy("depth", "bits").agg(F.sum("n").alias("held"))
    fitting = sizes.where((F.col("held") <= bucket_rows) | (F.col("depth") == MOST_BITS))
    found = levels.join(fitting, ["depth", "bits"]).groupBy("slot").agg(F.min("depth").alias("depth"))
    return found.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {MOST_BITS} - depth), {MOST_BITS} - depth)"))


def build_index(documents: DataFrame, tables: Intermediates, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Writes the index: ``bucket``, ``depth``, ``key``, ``doc_id``, ``row`` number and ``text_sha256``, in bucket order."""
    text, row = normalised(), F.monotonically_increasing_id().alias("row")
    entries = documents.select("doc_id", row, F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256"))
    entries = tables.table(entries, "entries")
    entries = entries.withColumn("slot", F.shiftrightunsigned("key", 64 - MOST_BITS).cast("int"))
    placed = entries.join(F.broadcast(directory(entries, bucket_rows)), "slot")
    ordered = placed.repartitionByRange("bucket", "key", "doc_id").sortWithinPartitions("bucket", "key", "doc_id")
    index = tables.table(ordered.select("bucket", "depth", "key", "doc_id", "row", "text_sha256"), "index")
    tables.drop("entries")
    return index


def duplicate_groups(documents: DataFrame, index: DataFrame, tables: Intermediates) -> DataFrame:
    """Per text that occurs more than once: its ``key``, digest, smallest document id, number of rows, and the row that stays."""
    chains = index.groupBy("bucket", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chains = tables.table(chains.select("key"), "chains")
    texts = documents.select("doc_id", normalised().alias("text")).withColumn("key", F.xxhash64("text"))
    groups = may_match(texts, chains, "key").groupBy("key", "text")
    groups = groups.agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = tables.table(groups.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "groups")
    holders = index.join(groups, ["key", "text_sha256"]).where("doc_id <=> keep_id")
    holders = holders.groupBy("key", "text_sha256").agg(F.min("row").alias("keep_row"))
    return tables.table(groups.join(holders, ["key", "text_sha256"]), "kept-rows")


def mark_copies(documents: DataFrame, tables: Intermediates, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: the copy that stays, the number of copies, and the text's digest."""
    index = build_index(documents, tables, bucket_rows)
    found = index.join(duplicate_groups(documents, index, tables), ["key", "text_sha256"], "left")
    return found.select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def find_duplicates(documents: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """What ``mark_copies`` returns, with intermediate tables of its own."""
    return mark_copies(documents, Intermediates(documents.sparkSession, "exact-dedup"), bucket_rows)


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group with equal texts, all columns as they came.

    Only documents whose id may belong to a copy are shuffled.
    """
    tables = Intermediates(documents.sparkSession, "exact-dedup")
    copies = mark_copies(documents, tables).where("group_size > 1").groupBy("doc_id", "text_sha256")
    copies = copies.agg(F.count_if("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("kept = 0 OR rows > 1")
    copies = tables.table(copies.select(F.col("doc_id").alias("copy_id"), "text_sha256", "kept"), "copies")
    for name in ("index", "chains", "groups", "kept-rows"):
        tables.drop(name)

    rows = documents.select(F.col("doc_id").alias("copy_id"), F.struct("*").alias("document"))
    digest = F.sha2(normalised("document.text"), 256)
    others = may_match(rows, copies, "copy_id").withColumn("text_sha256", digest).alias("others")
    same = F.expr("others.copy_id <=> copies.copy_id AND others.text_sha256 = copies.text_sha256")
    single = others.join(copies.alias("copies"), same, "left_anti").select("document")
    repeated = others.join(copies.where("kept > 0").alias("copies"), same, "left_semi")
    repeated = repeated.dropDuplicates(["copy_id", "text_sha256"]).select("document")
    return cannot_match(rows, copies, "copy_id").select("document").union(single).union(repeated).select("document.*")


def deduplicate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_duplicates(read_table(spark, tables_dir, "documents"))
