"""Searchable transcripts of episode audio, as Spark jobs.

The pipeline picks up new audio files with Structured Streaming, derives series
and episode numbers from their names, transcribes and cleans them through
pluggable model backends, keeps an embedding index in step with the clean
table's change feed, and answers search requests with an exact top-k
similarity search. Around it sit batch reports over the tables it keeps.
"""

__version__ = "0.1.0"
