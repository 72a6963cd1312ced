"""Index and search jobs, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talefinder.operators import ann
from talefinder.operators import index as IX
from talefinder.operators import search as S
from talefinder.operators import similar, tracing
from talefinder.sources.tables import read_table
from talefinder.streaming.sink import write_fresh

# The default question of the search box: a plot a viewer remembers.
DEFAULT_QUESTION = "a kis mozdony eltéved a ködben és Pip segít neki"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def build_index(spark: SparkSession, root: str) -> DataFrame:
    """One current clean transcript per file name with its bucket count."""
    return IX.transcript_index(_t(spark, root, "clean_changes"))


def chunk_index(spark: SparkSession, root: str) -> DataFrame:
    """Word windows of current clean transcripts with their buckets."""
    return IX.chunk_index(_t(spark, root, "clean_changes"))


def compact_index(spark: SparkSession, root: str) -> DataFrame:
    """The chunk index reduced to current entries, written to a new location."""
    out = IX.compacted(_t(spark, root, "chunk_vectors"))
    return write_fresh(out, "compact_index")


def vector_validation(spark: SparkSession, root: str) -> DataFrame:
    """Index entries whose vectors cannot be searched, written to a quarantine table."""
    bad = IX.entry_problems(_t(spark, root, "chunk_vectors"))
    return write_fresh(bad, "index_quarantine")


def entries_needing_reembed(spark: SparkSession, root: str) -> DataFrame:
    """Files whose current entries must be embedded again."""
    return IX.entries_needing_reembed(_t(spark, root, "chunk_vectors"))


def index_consistency(spark: SparkSession, root: str) -> DataFrame:
    """The chunk index checked against the clean table's change feed."""
    return IX.index_consistency(_t(spark, root, "chunk_vectors"), _t(spark, root, "clean_changes"))


def vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Exact top-5 current chunks per logged request vector."""
    return S.vector_top_k(_t(spark, root, "search_requests"), _t(spark, root, "chunk_vectors"))


def chunk_search(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 episodes per logged request, by best current chunk."""
    return S.chunk_search(_t(spark, root, "search_requests"), _t(spark, root, "chunk_vectors"))


def search_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 episodes per logged request with heading and snippet."""
    return S.search_episodes(
        _t(spark, root, "search_requests"), _t(spark, root, "chunk_vectors"), _t(spark, root, "clean_changes")
    )


def hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hits per non-blank logged request."""
    req = _t(spark, root, "search_requests")
    return S.hit_counts(req, S.chunk_search(req, _t(spark, root, "chunk_vectors")))


def hits_per_episode(spark: SparkSession, root: str) -> DataFrame:
    """How often each episode is returned, and how often first."""
    return S.hits_per_episode(S.chunk_search(_t(spark, root, "search_requests"), _t(spark, root, "chunk_vectors")))


def never_found_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Current transcripts no logged search returned."""
    hits = S.chunk_search(_t(spark, root, "search_requests"), _t(spark, root, "chunk_vectors"))
    return S.never_found(_t(spark, root, "clean_changes"), hits)


def search_recall_at_5(spark: SparkSession, root: str) -> DataFrame:
    """Share of passage-quoting requests that find their transcript."""
    req = _t(spark, root, "search_requests")
    hits = S.chunk_search(req, _t(spark, root, "chunk_vectors"))
    return S.recall_at_k(req, _t(spark, root, "clean_changes"), hits)


def search_episodes_text(spark: SparkSession, root: str) -> DataFrame:
    """Top-5 current transcripts per request text by hashed-token cosine."""
    return S.search_text(_t(spark, root, "search_requests"), _t(spark, root, "clean_changes"))


def answer_one_query(spark: SparkSession, root: str, question: str = DEFAULT_QUESTION) -> DataFrame:
    """The search box: the five best current transcripts for one question."""
    return S.answer_one(spark, question, _t(spark, root, "clean_changes"))


def approximate_vector_search(spark: SparkSession, root: str, spare: int = ann.SPARE) -> DataFrame:
    """Approximate top-5 episodes per logged request: coarse scores first, exact ones for the best."""
    return ann.approximate_chunk_search(_t(spark, root, "search_requests"), _t(spark, root, "chunk_vectors"), spare=spare)


def approximate_vector_search_recall(spark: SparkSession, root: str, spare: int = ann.SPARE) -> DataFrame:
    """Per request, the share of the exact search's episodes that the approximate search finds."""
    return ann.recall_per_request(chunk_search(spark, root), approximate_vector_search(spark, root, spare))


def judged_search_quality(spark: SparkSession, root: str, hits: DataFrame | None = None) -> DataFrame:
    """How well the top five episodes match human judgments; ``hits`` are those of the chunk search by default."""
    return S.judged_quality(chunk_search(spark, root) if hits is None else hits, _t(spark, root, "search_relevance_labels"))


def index_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per file, how long its commits waited for the index, and how many still wait."""
    return IX.index_freshness(_t(spark, root, "chunk_vectors"), _t(spark, root, "clean_changes"))


def unsearchable_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every episode that no search can return, with the stage at which it dropped out."""
    return tracing.unsearchable_episodes(*(_t(spark, root, name) for name in ("audio_files", "raw_transcripts", "clean_changes", "chunk_vectors")))


def similar_episodes(spark: SparkSession, root: str) -> DataFrame:
    """For each indexed episode, the five others with the most similar story."""
    return similar.similar_episodes(_t(spark, root, "chunk_vectors"))


def semantic_search_relevance(spark: SparkSession, root: str) -> DataFrame:
    """Each logged request's top-5 episodes with a lexical relevance judgement."""
    req = _t(spark, root, "search_requests")
    hits = S.chunk_search(req, _t(spark, root, "chunk_vectors"))
    return S.lexical_relevance(req, hits, _t(spark, root, "clean_changes"))


__all__ = [n for n, v in list(globals().items()) if callable(v) and getattr(v, "__module__", None) == __name__ and not n.startswith("_")]
