"""A training corpus from raw documents: filter, thin out, protect, mix and encode.

Each stage takes the documents that the one before kept, applies one operator of
``talefinder.llm`` and returns documents again; the last adds their piece ids.
``run`` writes every stage as Parquet in the shared folder and goes on from the
written table, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talefinder.llm import jobs, mixing, pieces, pseudonyms, quality, simhash
from talefinder.session import new_work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on these documents, scores 0.5 or more."""
    scorer = quality.train(docs)
    return docs.where(quality.quality("text", scorer) >= 0.5) if scorer else docs


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows are told apart by id and text, since ids may repeat; of fully equal
    rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    groups = simhash.simhash_groups(docs.select(row.alias("row"), "text"), key="row", width=3, distance=3)
    firsts = groups.where("row = component_id").groupBy(F.xxhash64("row").alias("first"), "row").agg(F.count("*").alias("copies"))
    whole = docs.select(F.struct("*").alias("doc"), row.alias("own"))  # columns of docs keep their names inside doc
    kept = whole.join(firsts, (F.xxhash64("own") == F.col("first")) & F.col("own").eqNullSafe(F.col("row")))
    once, more = kept.where("copies = 1"), kept.where("copies > 1")
    return once.select("doc.*").unionByName(more.dropDuplicates(["row"]).select("doc.*"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(docs, jobs.pseudonym_key())


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids; few words are kept, since executors still hold memory of earlier stages."""
    return pieces.with_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"), kept_words=50_000)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each_group),
    ("pseudonyms", without_personal_data),
    ("source mixing", mixed_sources),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last stage's table."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
