"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Lines are known by a 128-bit hash of their key: the line stripped of blanks, A-Z in
lower case. A run holds one row per key (documents having it, largest document)
sorted by the hash. Each batch of documents adds a run of its own at level 0; when a
level has ``fanout`` runs they are merged into one of the next level, so the number
of runs grows with the logarithm of the number of batches and every row is rewritten
as often. Texts lose their repeated lines by an anti-join of their line hashes with
the runs.

Only built-in DataFrame functions are used. Counting combines before its shuffle,
so a line that is in every document is one row per task there, and the anti-join
carries hashes and positions, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.strings import BLANKS, lower_ascii
from starloom.llm.tables import run_folder, settle, texts

SHORTEST_KEY = 20   #: shorter lines are never removed
DOCUMENTS = 3       #: documents that must share a line before it is removed
FANOUT = 4          #: runs of a level that are merged into one
BATCHES = 4         #: batches into which a whole table is cut

RUN = "high long, low long, documents long, last_doc long"


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hash(line: Column, shortest: int) -> Column:
    """Two independent 64-bit hashes of a line's key; null for a key that is too short."""
    key = lower_ascii(F.btrim(line, F.lit(BLANKS)))
    return F.when(F.char_length(key) >= shortest,
                  F.struct(F.xxhash64(key).alias("high"),
                           F.xxhash64(F.lit(1), key).alias("low")))


class LineRuns:
    """Runs of line hashes in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add a batch's lines (``doc``, ``doc_id``, ``hash``) as a run and merge full levels."""
        own = (lines.where(F.col("hash").isNotNull())
               .groupBy("hash.high", "hash.low")
               .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc")))
        self._put(0, own)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged = self._sum(self.levels[level])
            self._put(level + 1, merged)
            self.levels[level] = []
            level += 1

    def _put(self, level: int, run: DataFrame) -> None:
        path = f"{self.folder}/run-{self.written:05d}-level-{level}"
        run.sortWithinPartitions("high", "low").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def _sum(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.schema(RUN).parquet(*paths)
        return rows.groupBy("high", "low").agg(F.sum("documents").alias("documents"),
                                               F.max("last_doc").alias("last_doc"))

    def repeated(self, documents: int) -> DataFrame:
        """Keys found in at least so many documents, with the largest document."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], RUN)
        if len(paths) == 1:  # one run has each key once
            return self.spark.read.schema(RUN).parquet(*paths).where(
                F.col("documents") >= documents)
        return self._sum(paths).where(F.col("documents") >= documents)


def drop_repeated_lines(docs: DataFrame, documents: int = DOCUMENTS,
                        shortest: int = SHORTEST_KEY, batches: int = BATCHES) -> DataFrame:
    """Texts without the lines that at least ``documents`` documents share.

    Such a line stays only in the largest ``doc_id`` that has it. Returns the columns of
    ``docs`` with the new ``text``, and ``n_lines`` and ``n_dropped``, which replace columns
    of these names. A null or empty text is one empty line. A row that repeats another
    exactly counts once; rows that share a ``doc_id`` with different texts count each, and
    all rows with the largest id keep the line. A null ``doc_id`` counts and keeps its lines.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-runs")
    whole = texts(docs, F.struct(*docs.columns).alias("row")).withColumn(
        "text_hash", F.xxhash64("text"))
    found = F.transform(text_lines(F.col("text")),
                        lambda line, at: F.struct(at.alias("at"),
                                                  line_hash(line, shortest).alias("hash")))
    lines = settle(
        whole.select("doc_id", "text_hash", F.explode(found).alias("line"))
        .select("doc_id", "text_hash", "line.*",
                F.pmod("text_hash", F.lit(batches)).alias("batch")), f"{folder}/lines")
    runs = LineRuns(spark, f"{folder}/runs")
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch)
                 .dropDuplicates(["doc_id", "text_hash", "hash"]))
    repeated = runs.repeated(documents)
    stay = (lines.join(repeated, (lines.hash.high == repeated.high) & (lines.hash.low == repeated.low)
                       & (lines.doc_id < repeated.last_doc), "left_anti")
            .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
            .agg(F.sort_array(F.collect_set("at")).alias("stay")))
    kept = F.transform(F.coalesce("stay", F.array().cast("array<int>")),
                       lambda at: F.get(F.col("lines"), at))
    joined = (whole.join(stay, whole.doc_id.eqNullSafe(F.col("of_doc"))
                         & (whole.text_hash == F.col("of_text")), "left")
              .withColumn("lines", text_lines(F.col("text"))))
    carried = [F.col("row")[c].alias(c) for c in docs.columns
               if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *carried, F.array_join(kept, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.coalesce(F.size("stay"), F.lit(0))).cast("long").alias("n_dropped"))
