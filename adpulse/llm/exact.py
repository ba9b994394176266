"""Exact de-duplication of texts by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from adpulse.runtime import checkpoint_dir

#: Runs merged into one at each round of the exchange.
FAN_IN = 8


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id``, ``text_sha256`` and the independent check values of each normalised text.

    Every run of blanks (space, tab to carriage return) becomes one space; a
    null text counts as empty.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("_text")).select(
        "doc_id",
        F.sha2("_text", 256).alias("text_sha256"),
        F.struct(F.xxhash64("_text").alias("hash"), F.octet_length("_text").alias("bytes")).alias("check"),
    )


def merge_runs(rows: DataFrame, rounds: int) -> DataFrame:
    """Merge digest runs until each digest has one row: its smallest id and its count.

    Rows start in ``FAN_IN ** rounds`` runs by document.  In each round a run
    trades with ``FAN_IN - 1`` peers: one octal digit of the run's origin is replaced by
    a digit of the digest, so afterwards each run holds a narrower digest
    range from more origins.  Rows travel by run alone.  Where they arrive they
    are merged in the order of their digests, and of equal neighbours only the
    smallest identifier goes on, provided that length and a second hash agree
    too; a digest whose checks differ stays apart.  A text with any number of
    copies is thus one row per run after every round.
    """

    def digit(value: Column, k: int) -> Column:
        return F.pmod(F.floor(value / F.lit(FAN_IN**k)), F.lit(FAN_IN))

    keyed = rows.select(
        "text_sha256", "check", "doc_id", F.lit(1).cast("bigint").alias("group_size"),
        F.hash("doc_id").cast("bigint").alias("_origin"),
        F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("bigint").alias("_range"),
    )
    for level in range(rounds):
        run = [digit(F.col("_range"), k) for k in range(level + 1)]
        run += [digit(F.col("_origin"), k) for k in range(level + 1, rounds)]
        place = sum((d * FAN_IN**k for k, d in enumerate(run)), F.lit(0))
        keyed = keyed.withColumn("_run", place.cast("int")).repartition("_run")
        # The smallest of a struct is found by a sorted aggregation, which merges neighbours; ids come before nulls.
        keyed = keyed.groupBy("_run", "text_sha256", "check").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")).alias("_least"),
            F.sum("group_size").alias("group_size"), F.first("_range").alias("_range"),
        ).withColumn("doc_id", F.col("_least.doc_id")).drop("_least")
        # What is left of the origin is the run's own number.
        keyed = keyed.withColumn("_origin", F.col("_run").cast("bigint"))
    return keyed.select("text_sha256", "check", F.col("doc_id").alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Name, for every document, the row that stays among those with an equal text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256``.  Null and empty
    texts are equal.  A row without an id never stays unless no row of its
    group has one; then ``keep_id`` is null and all of them stay, since none
    can be told apart.  Rows that repeat the kept id are all kept.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = digests(docs, id_col, text_col).checkpoint()
    rounds, tasks = 2, int(spark.conf.get("spark.sql.shuffle.partitions"))
    while FAN_IN**rounds < tasks:
        rounds += 1
    groups = merge_runs(rows, rounds)
    return rows.join(groups, ["text_sha256", "check"], "left").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``docs``, all columns, without the rows whose text a smaller id also has.

    Rows without an id cannot be named and stay.
    """
    gone = exact_duplicates(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone.distinct(), F.col(id_col) == F.col("_gone"), "left_anti")
