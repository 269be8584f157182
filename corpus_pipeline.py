"""From raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before kept: toxic
documents go, lines that many documents share go, one document of each near-duplicate
group stays, personal data is masked, and the rest is packed into token windows. All but
the last return the columns of ``documents``. ``folder`` holds the tables; only the
toxicity stage reads another one, ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import line_runs, packing, personal_data, simhash, toxicity
from starloom.llm.jobs import tokenizer_file
from starloom.llm.tables import read_table, run_folder, settle


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, where no operator's own columns can replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str], new_texts: bool = False) -> DataFrame:
    """The columns that came in; with new texts, ``n_chars`` is their length."""
    def column(name: str):
        if name == "text":
            return F.col("text")
        if name == "n_chars" and new_texts:
            return F.char_length("text").cast("long").alias(name)
        return F.col("others")[name].alias(name)
    return rows.select(*map(column, columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is under the threshold; null and empty texts have no toxic words and stay."""
    model = toxicity.train_on_labels(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_documents(_packed(docs), model)
    return _unpacked(scored.where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share, but for the last holder.

    A document of such lines only stays, with an empty text; a null text becomes empty.
    """
    return _unpacked(line_runs.drop_repeated_lines(_packed(docs)), docs.columns, new_texts=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest document of each SimHash group; documents without an id stay as they are.

    Texts without words are near-duplicates of each other. Of repeated rows one stays.
    """
    packed = _packed(docs)
    kept = simhash.first_of_groups(packed).unionByName(packed.where("doc_id is null"))
    return _unpacked(kept, docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind; null texts stay null."""
    field = personal_data.train_on_documents(docs)
    return _unpacked(personal_data.mask_personal_data(_packed(docs), field), docs.columns, new_texts=True)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in windows of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is written to the shared folder."""
    docs = read_table(spark, folder, "documents")
    scratch = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        docs = settle(stage(spark, docs, folder), f"{scratch}/stage-{number}")
    return STAGES[-1][1](spark, docs, folder)
