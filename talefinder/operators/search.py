"""Search: ranking current index entries or transcripts for search requests.

Requests that carry the same vector (a popular text asked many times) are
searched once: each distinct ``(model_id, vector)`` is represented by its
smallest ``query_id`` and the ranking is copied back to every request that
shares it. The ranking itself is the blocked exact search of
:mod:`talefinder.operators.knn`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talefinder.functions.embedding import DEFAULT_DIM, Embedder, token_buckets
from talefinder.functions.text import heading, normalise_text, snippet, strip
from talefinder.operators import knn
from talefinder.operators.changefeed import current_rows
from talefinder.operators.index import current_entries, non_blank, transcript_index
from talefinder.operators.requests import normalize_queries, searchable
from talefinder.session import shared_dir

TOP_K = 5
RECALL_MIN_WORDS = 6


def _vector_requests(requests: DataFrame) -> DataFrame:
    return searchable(requests).where(F.col("query_embedding").isNotNull()).select(
        "query_id", F.col("model_id").alias("model"), F.col("query_embedding").alias("vec")
    )


def _dedupe(queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(model, vec)`` with a representative id, and the id map back."""
    reps = queries.groupBy("model", "vec").agg(F.min("query_id").alias("qid"))
    members = queries.alias("q").join(
        reps.alias("r"), F.col("q.model").eqNullSafe(F.col("r.model")) & (F.col("q.vec") == F.col("r.vec"))
    ).select(F.col("q.query_id").alias("query_id"), F.col("r.qid").alias("qid"))
    return reps.select("qid", "model", "vec"), members


def _index_items(chunks: DataFrame) -> DataFrame:
    return current_entries(chunks).select(
        "filename", "chunk_id", F.col("model_id").alias("model"), F.col("embedding").alias("vec")
    )


def _ranked(queries: DataFrame, items: DataFrame, k: int, per_file: bool, **sizes: int) -> DataFrame:
    reps, members = _dedupe(queries)
    cand = knn.top_k_candidates(reps, items, k, per_file=per_file, **sizes)
    ranked = knn.rank(cand, k, per_file=per_file)
    return members.join(ranked, "qid").drop("qid")


def vector_top_k(requests: DataFrame, chunks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Exact top-``k`` current chunks per request vector, by cosine."""
    sizes = {"n_queries": requests.count(), "n_items": chunks.count()}
    r = _ranked(_vector_requests(requests), _index_items(chunks), k, per_file=False, **sizes)
    return r.select("query_id", "rank", "filename", "score", "chunk_id")


def chunk_search(requests: DataFrame, chunks: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-``k`` episodes per request, each scored by its best current chunk."""
    sizes = {"n_queries": requests.count(), "n_items": chunks.count()}
    r = _ranked(_vector_requests(requests), _index_items(chunks), k, per_file=True, **sizes)
    return r.select("query_id", "rank", "filename", "score")


def with_display(hits: DataFrame, rows: DataFrame) -> DataFrame:
    """Add heading and snippet from each hit's current transcript row; both null without one."""
    disp = rows.select(
        "filename",
        heading("series", "episode").alias("heading"),
        snippet("transcript_text").alias("snippet"),
    )
    return hits.join(disp, "filename", "left")


def search_episodes(requests: DataFrame, chunks: DataFrame, changes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top-``k`` episodes per request with heading and snippet.

    Files replay independently, so only the changes of files that were hit are
    replayed. The hits, at most ``k`` rows a request, are written once for that.
    """
    shared_dir(requests.sparkSession)
    hits = chunk_search(requests, chunks, k).checkpoint()
    shown = changes.join(hits.select("filename").distinct(), "filename", "left_semi")
    out = with_display(hits, transcript_index(shown))
    return out.select("query_id", "rank", "filename", "score", "heading", "snippet")


def search_by_model(requests: DataFrame, entries: DataFrame, changes: DataFrame, embedder: Embedder, k: int = TOP_K) -> DataFrame:
    """Top-``k`` episodes per request text, by the embedding model that ``entries`` were made with.

    ``entries`` are the model's current index entries. Every distinct text is
    embedded once.
    """
    asked = normalize_queries(requests)
    texts = asked.groupBy("query_text").agg(F.min("query_id").alias("qid"))
    model = F.lit(embedder.model_id).alias("model")
    queries = texts.select("qid", model, embedder.embed(F.col("query_text")).alias("vec"))
    items = entries.select("filename", "chunk_id", model, F.col("embedding").alias("vec"))
    found = knn.top_k_candidates(queries, items, k, n_queries=requests.count(), n_items=entries.count(), per_file=True)
    hits = asked.join(texts, "query_text").join(knn.rank(found, k, per_file=True), "qid")
    shown = transcript_index(changes).select("filename", "series", "episode")
    return hits.join(shown, "filename", "left").select("query_id", "rank", "filename", "series", "episode", "score")


def hit_counts(requests: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits per non-blank request (0 to k) and whether it found nothing."""
    per = hits.groupBy("query_id").agg(F.count("*").alias("_n"))
    q = searchable(requests).select("query_id")
    j = q.join(per, "query_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return j.select("query_id", n.alias("hit_count"), (n == 0).alias("no_match"))


def hits_per_episode(hits: DataFrame) -> DataFrame:
    return hits.groupBy("filename").agg(
        F.count("*").alias("appearances"), F.count(F.when(F.col("rank") == 1, 1)).alias("top1")
    )


def never_found(changes: DataFrame, hits: DataFrame) -> DataFrame:
    """Current, non-blank transcripts that no logged search returned."""
    rows = non_blank(transcript_index(changes)).select("filename")
    return rows.join(hits.select("filename").distinct(), "filename", "left_anti")


def _text_items(rows: DataFrame, dim: int) -> DataFrame:
    return rows.where(F.col("transcript_text").isNotNull()).select(
        "filename",
        F.lit(0).alias("chunk_id"),
        F.lit("hashed").alias("model"),
        token_buckets("transcript_text", dim).alias("vec"),
    )


def _text_queries(requests: DataFrame, dim: int) -> DataFrame:
    return searchable(requests).select(
        "query_id", F.lit("hashed").alias("model"), token_buckets("query_text", dim).alias("vec")
    )


def search_text(requests: DataFrame, changes: DataFrame, k: int = TOP_K, dim: int = DEFAULT_DIM) -> DataFrame:
    """Top-``k`` current transcripts per request text by hashed-token cosine."""
    items = _text_items(transcript_index(changes), dim)
    sizes = {"n_queries": requests.count(), "n_items": changes.count()}
    r = _ranked(_text_queries(requests, dim), items, k, per_file=False, presence_dim=dim, **sizes)
    return r.select("query_id", "rank", "filename", "score")


def answer_one(spark: SparkSession, text: str, changes: DataFrame, k: int = TOP_K, dim: int = DEFAULT_DIM) -> DataFrame:
    """The search box: one text in, the ``k`` best current transcripts out.

    Blank text searches nothing and gives no rows.
    """
    asked = spark.range(1).select(F.length(strip(F.lit(text))).alias("n"), token_buckets(F.lit(text), dim).alias("buckets")).head()
    rows = current_rows(changes)
    buckets = asked.buckets if asked.n else []
    scored = rows.select("*", token_buckets("transcript_text", dim).alias("_b")).select(
        "*", F.size(F.array_intersect("_b", F.array(*map(F.lit, buckets)).cast("array<int>"))).alias("_shared")
    )
    score = F.round(F.col("_shared") / F.sqrt(F.nullif(F.lit(len(buckets)) * F.size("_b"), F.lit(0))), knn.ROUND_DIGITS)
    # Filtered after the limit: before it, the filter would work out every text's buckets a second time.
    best = scored.withColumn("score", score).orderBy(F.desc_nulls_last("score"), "filename").limit(k).where("score > 0")
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "filename")).cast("int")  # over k rows
    return best.select(
        rank.alias("rank"), "filename", "score", heading("series", "episode").alias("heading"), snippet("transcript_text").alias("snippet")
    )


def _trigrams(words: Column) -> Column:
    """The distinct runs of three words, space-joined; fewer words make one run."""

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - 2, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.concat_ws(" ", F.slice(w, i, 3))))

    return F.flatten(F.transform(F.array(words), runs))  # bound once, not split again for every run


def recall_at_k(requests: DataFrame, changes: DataFrame, hits: DataFrame, min_words: int = RECALL_MIN_WORDS) -> DataFrame:
    """Share of requests quoting a current transcript that find it in their hits.

    A request counts when its normalised text has at least ``min_words``
    words and is a substring of some current transcript's normalised text.
    Containment is found without pairing every request with every
    transcript: a quoted passage's interior words are whole words of the
    transcript, so both meet on the interior word trigram that the fewest
    transcripts hold, and only those pairs are checked exactly.
    """
    q = requests.select("query_id", normalise_text("query_text").alias("q"))
    q = q.where(F.size(F.split("q", " ")) >= min_words)
    texts = q.groupBy("q").agg(F.min("query_id").alias("id"))
    docs = transcript_index(changes).select("filename", normalise_text("transcript_text").alias("d")).where(
        F.col("d").isNotNull() & (F.length("d") > 0)
    )
    grams = docs.select("filename", F.explode(_trigrams(F.split("d", " "))).alias("gram"))
    inner = F.split("q", " ")
    asked = texts.select("id", F.explode(_trigrams(F.slice(inner, F.lit(2), F.size(inner) - 2))).alias("gram"))
    held = grams.groupBy("gram").agg(F.count("*").alias("held"))
    rarest = asked.join(held, "gram").groupBy("id").agg(F.min(F.struct("held", "gram")).alias("best")).select("id", "best.gram")
    cand = texts.join(rarest.join(grams, "gram"), "id").join(docs, "filename").where(F.col("d").contains(F.col("q")))
    answers = cand.select("q", "filename").distinct().join(q, "q").select("query_id", "filename")
    marked = answers.join(
        hits.select("query_id", "filename", F.lit(1).alias("_hit")), ["query_id", "filename"], "left"
    )
    per_request = marked.groupBy("query_id").agg(F.max(F.coalesce("_hit", F.lit(0))).alias("_found"))
    out = per_request.agg(F.count("*").alias("requests"), F.coalesce(F.sum("_found"), F.lit(0)).cast("long").alias("found"))
    return out.select(
        "requests",
        "found",
        F.when(F.col("requests") > 0, F.col("found") / F.col("requests")).cast("double").alias("recall"),
    )


def judged_quality(hits: DataFrame, labels: DataFrame, k: int = TOP_K) -> DataFrame:
    """How well each judged request's hits match human judgments, as normalised discounted gain.

    A pair's grade is the mean of its judgments; unjudged pairs count 0. The
    gain of the hits is set against that of the ``k`` best judged episodes in
    the best order; it is null where no judged episode is worth anything.
    """
    grades = labels.where(F.col("relevance").isNotNull()).groupBy("query_id", "filename").agg(F.avg("relevance").alias("grade"))
    gain = F.col("grade") / F.log2(F.col("rank") + 1)
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("grade")))
    ideal = grades.withColumn("rank", order).where(F.col("rank") <= k).groupBy("query_id").agg(F.sum(gain).alias("ideal"))
    found = hits.join(grades, ["query_id", "filename"], "left").groupBy("query_id").agg(
        F.count("*").alias("hits"), F.count("grade").alias("judged_hits"), F.sum(gain).alias("dcg")
    )
    zero = F.lit(0).cast("long")
    return ideal.join(found, "query_id", "left").select(
        "query_id",
        F.coalesce("hits", zero).alias("hits"),
        F.coalesce("judged_hits", zero).alias("judged_hits"),
        F.when(F.col("ideal") > 0, F.coalesce("dcg", F.lit(0.0)) / F.col("ideal")).alias("ndcg"),
    )


__all__ = [
    "answer_one",
    "chunk_search",
    "hit_counts",
    "hits_per_episode",
    "judged_quality",
    "never_found",
    "recall_at_k",
    "search_episodes",
    "search_by_model",
    "search_text",
    "vector_top_k",
    "with_display",
]


def lexical_relevance(requests: DataFrame, hits: DataFrame, changes: DataFrame, threshold: float = 0.5, dim: int = DEFAULT_DIM) -> DataFrame:
    """A model-free relevance judgement of each hit.

    ``coverage`` is the share of the request's hashed tokens that the hit's
    current transcript also holds; a hit is judged ``relevant`` when coverage
    reaches ``threshold``. Requests are compared with their own hits only.
    """
    q = searchable(requests).select("query_id", token_buckets("query_text", dim).alias("_qb"))
    d = transcript_index(changes).select("filename", token_buckets("transcript_text", dim).alias("_db"))
    j = hits.join(q, "query_id").join(d, "filename", "left")
    shared = F.size(F.array_intersect("_qb", F.coalesce("_db", F.array().cast("array<int>"))))
    cov = F.when(F.size("_qb") > 0, shared / F.size("_qb")).cast("double")
    return j.select("query_id", "rank", "filename", "score", cov.alias("coverage"), (F.coalesce(cov, F.lit(0.0)) >= threshold).alias("relevant"))
