"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The input tables are `documents` (doc_id, text, lang, source), `benchmark` (item_id, text) and `embeddings` (vec_id,
embedding). Queries that write files use a new work directory on the cluster's shared storage.
"""

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment,
    language,
    mixing,
    neighbours,
    pii,
    secret_scan,
    sharding,
    simhash,
    token_store,
)
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.fragments import Fragment, build_decimal_id_table
from tillroll.llm.patterns import Rule, count_spans_by_kind, format_spans
from tillroll.llm.pieces import (
    SENTENCEPIECE_MODEL_FILE,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tillroll.llm.pii_examples import generate_self_supervised_examples
from tillroll.llm.tokenizing import TextEncoder, default_tokenizer_file
from tillroll.sources.folders import join_path, materialize, new_work_folder

END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
NUM_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 20


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the named Parquet table from `data_dir`."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's 5-word shingles."""
    documents_df, benchmark_df = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents_df, benchmark_df)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, plus all pattern and model spans."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    spans_df = pii.find_pii(
        documents_df, pii.fit_pii_model(generate_self_supervised_examples(documents_df))
    )
    return _build_span_report(
        spans_df, F.filter("spans", lambda span: span["by_pattern"]), pii.BASE_RULES
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups_df = simhash.near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document using a new ledger: counts and a digest of the base-rule spans, plus all spans."""
    spans_df = secret_scan.scan_secrets(
        load_corpus_table(spark, data_dir, "documents"),
        new_work_folder(spark, "ledger"),
    )
    base_spans = F.filter(
        "spans",
        lambda span: span["kind"].isin([rule.kind for rule in secret_scan.BASE_RULES]),
    )
    return _build_span_report(spans_df, base_spans, secret_scan.BASE_RULES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbors by inner product for every 20th embedding, excluding itself."""
    embeddings_df = load_corpus_table(spark, data_dir, "embeddings")
    index_df = materialize(neighbours.build_index(embeddings_df))
    return neighbours.search_index(
        index_df, embeddings_df.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out from training for evaluation."""
    documents_df = load_corpus_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    predictions_df = language.identify_languages(
        documents_df, language.fit_language_profiles(documents_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each document's start offset, length and CRC-32."""
    return round_trip_token_files(
        load_corpus_table(spark, data_dir, "documents"),
        new_work_folder(spark, "tokens"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating duplicate texts up to shard capacity.

    Null text is treated as empty: it has size 1 and CRC-32 0, and is grouped with all other null and empty texts.
    """
    doc_stats_df = load_corpus_table(spark, data_dir, "documents").select(
        doc_id(),
        (F.octet_length(sanitized_text()) + 1).cast("bigint").alias("size"),
        F.crc32(sanitized_text()).alias("text_crc32"),
        F.unhex(F.sha2(sanitized_text(), 256)).alias("digest"),
    )
    doc_stats_df = materialize(doc_stats_df)
    assignments_df = sharding.assign_shards(
        doc_stats_df.drop("digest"),
        sharding.build_duplicate_links(doc_stats_df, "digest"),
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assignments_df.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a mix of 150% of the corpus, using no document more than twice."""
    return plan_weighted_mix(load_corpus_table(spark, data_dir, "documents")).amounts()


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and score the links by frequency."""
    tokenizers = alignment.TokenizerPair.load(
        default_tokenizer_file(), default_tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )
    aligned_df = alignment.align_tokens(
        load_corpus_table(spark, data_dir, "documents"), tokenizers
    )
    scores_df = alignment.score_links(
        aligned_df, alignment.count_pairs(aligned_df, tokenizers), tokenizers
    ).drop("doc_id")
    groups_hash = F.when(
        F.col("n_groups") > 0, _hash_token_groups(F.col("groups"), tokenizers)
    ).otherwise("")
    hashed_df = materialize(
        aligned_df.withColumn("groups_sha256", groups_hash).drop("groups")
    )
    output_columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    return hashed_df.join(scores_df, "row").select(*output_columns)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count (including EOS) and digests of its ids and decoded text."""
    model = PieceModel.load(default_tokenizer_file(SENTENCEPIECE_MODEL_FILE))
    decoded_df = decode_pieces(
        encode_pieces(load_corpus_table(spark, data_dir, "documents"), model), model
    )
    # Casting the array to a string gives "[1, 2]" without holding an object per element, as joining the ids would.
    space_separated_ids = F.replace(
        F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(",")
    )
    return decoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(space_separated_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def plan_weighted_mix(documents_df: DataFrame) -> mixing.MixPlan:
    """Plan a mix that assigns `SOURCE_WEIGHTS` round-robin to the sources, sorted by name."""
    return mixing.plan_mix(
        documents_df, mixing.assign_cyclic_weights(documents_df, SOURCE_WEIGHTS)
    )


def round_trip_token_files(documents_df: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token files to `folder`, then read them back and summarize each document."""
    token_store.write_tokens(
        documents_df, folder, TextEncoder.load(default_tokenizer_file(), END_ID)
    )
    tokens_df = token_store.read_tokens(documents_df.sparkSession, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _build_span_report(
    spans_df: DataFrame, base_spans: Column, base_rules: Sequence[Rule]
) -> DataFrame:
    return spans_df.withColumn("base", base_spans).select(
        "doc_id",
        *count_spans_by_kind(F.col("base"), [rule.kind for rule in base_rules]),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _hash_token_groups(groups: Column, tokenizers: alignment.TokenizerPair) -> Column:
    """Return the SHA-256 of the packed token groups, serialized with `Fragment.written`."""
    decimal_id_table = build_decimal_id_table(max(map(len, tokenizers.lengths())))

    def hash_groups(packed: bytes) -> str:
        hasher = hashlib.sha256()
        for i, part in enumerate(Fragment.unpacked(packed).parts()):
            hasher.update((b";" if i else b"") + part.written(decimal_id_table))
        return hasher.hexdigest()

    def hash_batch(batch: pa.Array) -> pa.Array:
        return pa.array([hash_groups(packed.as_py()) for packed in batch], pa.string())

    return F.arrow_udf(hash_batch, "string")(groups)
