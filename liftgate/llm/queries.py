"""Predefined corpus queries, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftgate.functions.sql import with_columns
from liftgate.llm import (
    collocations,
    decontamination,
    html_text,
    jaccard,
    language_model,
    packing,
    quality,
    repeated_spans,
    sharding,
    surrogates,
    token_counts,
    toxicity,
    unigrams,
)
from liftgate.llm.batches import limit_arrow_batches
from liftgate.sources.readers import table_path
from liftgate.sources.warehouse import Warehouse

SURROGATE_KEY_SETTING = "spark.liftgate.surrogates.secret"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``pages`` or ``benchmark``.

    Sets an Arrow batch size suitable for long texts if the session has none configured.
    """
    limit_arrow_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the 20% held out from training."""
    docs = with_columns(_read_texts(spark, data_dir), held_out=_in_fold(0, of=5))
    return toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir)).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with the unigram baseline and language model, holding out 1/7 from both."""
    join_key = "struct(doc_id, xxhash64(text))"
    docs = with_columns(
        _read_texts(spark, data_dir), held_out=_in_fold(2, of=7), key=join_key
    )
    baseline = unigrams.score_unigrams(docs, training="NOT held_out")
    scores = language_model.score_texts(docs.drop("doc_id"), training="NOT held_out")
    return baseline.join(scores.drop("held_out").dropDuplicates(["key"]), "key").drop(
        "key"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's title and visible text."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_columns(
        html_text.extract_text(pages), n_chars="bigint(length(text))"
    ).drop("html")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, a too-short-or-repetitive flag and its ``kept`` flag."""
    return quality.judge_quality(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "kept",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those longer than a training sequence."""
    return token_counts.count_tokens(_read_texts(spark, data_dir), limit=2048).drop(
        "text"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans across documents and return word counts and a hash of the retained text."""
    deduplicated = repeated_spans.remove_repeated_spans(
        _read_texts(spark, data_dir), window=13
    )
    normalized = r"trim(regexp_replace(text, r'\s{2,}|[\t-\r]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized}, 256) AS kept_sha256"
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII with surrogate values and list the entity types found."""
    replaced = surrogates.replace_personal_data(
        _read_texts(spark, data_dir), get_surrogate_key(spark)
    )
    kinds_expr = "array_join(sort_array(array_distinct(entities.kind)), ',') AS kinds"
    return replaced.selectExpr("doc_id", "text", "n_entities", kinds_expr)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item IDs."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    contamination = decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark, window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
        "longest_match",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token training sequences."""
    return pack_document_sequences(_read_texts(spark, data_dir), keep_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and one match in it, at Jaccard >= 0.9 on 3-word shingles."""
    return jaccard.jaccard_components(
        _read_texts(spark, data_dir), ngram=3, threshold=0.9
    )


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into 40 equally sized shards and return each document's location."""
    old_layout = sharding.infer_layout(spark, table_path(data_dir, "documents"))
    new_layout = sharding.reshard(
        spark, old_layout, 40, Warehouse.scratch(spark).path("corpus.shards")
    )
    return sharding.read_shards(spark, new_layout).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 phrases of 2 to 5 words that occur at least 100 times."""
    docs = read_corpus_table(spark, data_dir)
    return collocations.mine_phrases(docs, top=2000, min_count=100, max_words=5)


def pack_document_sequences(docs: DataFrame, keep_ids: bool) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's checksum and position."""
    chunks = packing.tokenize_and_chunk(docs, capacity=2048, end_id=1)
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packing.pack_chunks(chunks, 2048, keep_ids=keep_ids).select(
        columns + ["ids"] * keep_ids
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.FactorizationMachine:
    """Train the toxicity model on 80% of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        f"NOT {_in_fold(0, of=5)}"
    )
    return toxicity.train_toxicity(_read_texts(spark, data_dir), labels)


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for PII surrogates. The default is public and for demos only."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "public example key")


def _in_fold(fold: int, of: int) -> str:
    return f"(crc32(string(doc_id)) % {of} <=> {fold})"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
