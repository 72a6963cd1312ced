"""The corpus operators applied to whole tables of a folder, one function of ``(spark, folder)`` each."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talefinder.llm import alignment, mixing, packing, pieces, pseudonyms, quality, repeats, simhash, sketches, slack, urls, vectors

#: Host, path prefix and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
PSEUDONYM_KEY_VARIABLE = "PSEUDONYM_KEY"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that TOKENIZER_DIR names; tasks get it with their code."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@cache
def _random_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret behind the pseudonyms, from the environment.

    Where none is set, a random one is made for this process: its pseudonyms are
    as safe, but match those of no other run.
    """
    return os.environ.get(PSEUDONYM_KEY_VARIABLE) or _random_key()


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near copies."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), width=3, distance=3)
    return groups.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, that of an edited version, and how near they and the next document are."""
    return sketches.compare_with_edited(_table(spark, folder, "documents"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 token ids with segment bounds and positions."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL judged by rules, or by its host's place in the link graph."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages"), rules)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that occur more than once."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),  # a character cut in two shows as a replacement mark
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    mixed = mixing.mix(_table(spark, folder, "documents"), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to the same text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    ids = pieces.with_pieces(docs, tokenizer_file("piece_bpe_32k.model"), restored="restored")
    return ids.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    scorer = quality.train(docs)
    score = quality.quality("text", scorer) if scorer else F.lit(None).cast("double")
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's number of near duplicates and the smallest id of its group."""
    return vectors.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by pseudonyms, and how many values were."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(), count="n_replaced")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the piece vocabulary cut each document, and how usual its linked ids are in the corpus."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.aligned_texts(_table(spark, folder, "documents"), *files, digest=True)
    return alignment.with_pair_counts(aligned).withColumnRenamed("groups", "groups_sha256")


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into as few sequences of 1,024 tokens as possible."""
    pieces = slack.token_pieces(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return slack.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32")), "doc_id", "piece")
