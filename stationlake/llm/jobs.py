"""Named corpus jobs: functions of `(spark, data_dir)` that apply one operator to entire tables.

Additional parameters are keyword-only and are exposed as options of `python -m stationlake.llm`.
Jobs that write files use the new directory `store_at`, defaulting to the shared scratch directory.
Training jobs save their model to `store_at`; passing that directory as `model_at` loads the model
and skips training. Jobs with a fully determined result have a brute-force DuckDB reference query
next to them for use in tests.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (
    decontamination,
    embedding_dedup,
    language_model,
    near_dedup,
    quality,
    segmentation,
    sharding,
    substring_dedup,
    token_store,
    toxicity,
)
from stationlake.llm.inputs import read_corpus_table, resolve_tokenizer_path
from stationlake.llm.training import in_fold
from stationlake.session import new_scratch_path

_RECORD_HEADER_BYTES = 8
_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+')"""


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    store_at: str | None = None,
    model_at: str | None = None,
) -> DataFrame:
    """Score every document for toxicity, holding out 25% for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    if model_at:
        model = toxicity.ToxicityModel.load(spark, model_at)
    else:
        labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        model = toxicity.fit_toxicity(docs, labels)
    if store_at:
        model.save(spark, store_at)
    scores = model.score(docs, threshold)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    store_at: str | None = None,
    model_at: str | None = None,
) -> DataFrame:
    """Score every document with an n-gram model trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    path = model_at or store_at or new_scratch_path(spark, "language-model")
    if not model_at:
        language_model.train_model(docs.filter(~held_out), path)
    scores = language_model.score_texts(docs, path)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


UNIGRAM_BASELINE_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token
    FROM documents JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""


def hilbert_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    n_shards: int = 24,
    store_at: str | None = None,
) -> DataFrame:
    """Write shards with equal document counts, clustered by language, source and length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = store_at or new_scratch_path(spark, "shards")
    sharding.write_shards(docs, path, ["lang", "source", "n_chars"], n_shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.read_shards(spark, path).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def substring_removal(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = substring_dedup.remove_repeated_spans(docs, min_words=min_words)
    n_bytes = "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
    return cleaned.selectExpr(
        "doc_id", "text", f"{n_bytes} AS removed_bytes", "removed"
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    store_at: str | None = None,
    model_at: str | None = None,
) -> DataFrame:
    """Score every document for quality, holding out 20% for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    if model_at:
        model = quality.QualityModel.load(spark, model_at)
    else:
        labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
        model = quality.fit_quality(docs, labels, metadata=["n_chars"])
    if store_at:
        model.save(spark, store_at)
    scores = model.score(docs, threshold)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Cluster embeddings by cosine similarity within each label, keeping one per cluster."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_similar_vectors(embeddings, threshold=threshold)


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.93),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, other FROM reach JOIN links ON links.vec_id = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = component_id AS kept
FROM reach GROUP BY vec_id
"""


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
    store_at: str | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, then read it back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = store_at or new_scratch_path(spark, "tokens")
    token_store.write_token_store(
        docs, path, resolve_tokenizer_path(tokenizer), end_id=end_id
    )
    stored = token_store.read_token_store(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.85,
) -> DataFrame:
    """Cluster near-duplicate documents and mark one per cluster as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        docs, shingle_words=shingle_words, threshold=threshold
    )


DOCUMENT_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 2, 1)),
        lambda i: array_to_string(words[i + 1:i + 3], ' '))) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def piece_segmentations(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    n_best: int = 4,
) -> DataFrame:
    """Compute each document's n-best SentencePiece segmentations and check that they decode."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return segmentation.segment_texts(
        docs, resolve_tokenizer_path(tokenizer), n_best=n_best
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report where the matches occur."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return decontamination.flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
