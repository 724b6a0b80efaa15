"""Queries that run each corpus operator with production settings on a directory's full `documents` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    col,
    concat,
    crc32,
    lower,
    lpad,
    size,
    sort_array,
)

from sitetally.llm.collocations import mine_collocations
from sitetally.llm.decontamination import flag_contaminated
from sitetally.llm.jaccard_join import near_duplicate_groups
from sitetally.llm.language_id import identify_language, train_language_id
from sitetally.llm.license_signatures import BASE_SIGNATURES
from sitetally.llm.licenses import scan_licenses
from sitetally.llm.line_dedup import remove_repeated_blocks
from sitetally.llm.packing import pack_documents
from sitetally.llm.quality_classifier import score_quality, train_quality_classifier
from sitetally.llm.quality_rules import BASE_POLICY, apply_policy, write_quality_metrics
from sitetally.llm.simhash import simhash_groups
from sitetally.llm.token_store import read_token_store, write_token_store
from sitetally.llm.tokens import vocabulary_path
from sitetally.llm.toxicity import score_toxicity, train_toxicity
from sitetally.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 0
LANGUAGE_VOCABULARY = "piece_bpe_32k.model"
TOXIC_FROM, GOOD_FROM = 0.3, 0.7
FOLDS, HELD_OUT_FOLD = 4, 2
COLLOCATIONS_PER_LANGUAGE = 2_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Flag documents in the held-out fold, which is excluded from all training. Null ids are never held out."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic sentence count and the span of its most toxic sentence."""
    documents = _read_texts(spark, sf_dir)
    model = train_toxicity(documents, _read_training_labels(spark, sf_dir, "toxic"))
    most_toxic = array_max(
        arrays_zip(
            *(f"toxic_sentences.{field}" for field in ("score", "start", "length"))
        )
    )
    return score_toxicity(documents, model, TOXIC_FROM).select(
        "doc_id",
        _is_held_out(),
        "score",
        _predicted_label(TOXIC_FROM),
        "n_sentences",
        size("toxic_sentences").alias("n_toxic_sentences"),
        most_toxic["start"].alias("worst_start"),
        most_toxic["length"].alias("worst_length"),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main quality metrics and its results under the base and web policies."""
    metrics_df = write_quality_metrics(
        _read_texts(spark, sf_dir), f"{create_scratch_folder(spark, 'quality')}/ledger"
    )
    return apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("failed_bits"))).alias("base_failed"),
        "kept",
        "policy",
        "failed_bits",
        "failed_rules",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and return each text with its removed line count."""
    deduplicated_df = remove_repeated_blocks(_read_texts(spark, sf_dir))
    return deduplicated_df.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of matches for the three base signatures."""
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_SIGNATURES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(_read_texts(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).cast("long").alias("first_word"),
        array_max(base_detections["first_word"]).cast("long").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(concat(base_detections["label"], "licenses")).alias("labels"),
        "score",
        array_join("licenses", ",").alias("resolved_labels"),
    )


def piece_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces_df = pack_documents(
        documents, vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pieces_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the layout of their pieces."""
    return piece_layout(read_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, count of matched `benchmark` items and best-match coverage."""
    return flag_contaminated(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    ).drop("text")


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    train_df = read_table(spark, sf_dir, "documents").filter(~_is_held_out())
    model = train_language_id(train_df, vocabulary_path(LANGUAGE_VOCABULARY))
    return identify_language(_read_texts(spark, sf_dir), model).select(
        "doc_id", _is_held_out(), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking at 85% Jaccard similarity or more on 4-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, sf_dir), shingle_words=4, percent=85
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the predicted probability that each document is of good quality."""
    documents = _read_texts(spark, sf_dir)
    model = train_quality_classifier(
        documents, _read_training_labels(spark, sf_dir, "quality")
    )
    return score_quality(documents, model).select(
        "doc_id", _is_held_out(), "score", _predicted_label(GOOD_FROM)
    )


def stored_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset and checksum."""
    path = create_scratch_folder(spark, "token-store")
    write_token_store(
        read_table(spark, sf_dir, "documents"),
        path,
        vocabulary_path(STORE_VOCABULARY),
        STORE_END_ID,
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "coded_bytes"
    )


def top_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top collocations per language, with phrase count `a`, part counts `l` and `r`, and word total `n`."""
    ranked_df = mine_collocations(
        read_table(spark, sf_dir, "documents"),
        min_count=10,
        max_words=3,
        fragment_percent=50,
    )
    return ranked_df.filter(col("rank") <= COLLOCATIONS_PER_LANGUAGE).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
        "score",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and connected component, linking within a Hamming distance of 3."""
    groups_df = simhash_groups(_read_texts(spark, sf_dir), shingle_words=3, radius=3)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
