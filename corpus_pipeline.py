"""Build training token files from raw documents: filter by language, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the full output of the previous one. All stages except the last return complete `documents` rows,
including any extra columns. Every stage accepts an empty table.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language import filter_by_relative_score, fit_language_profiles
from tillroll.llm.mixed_shards import write_shards
from tillroll.llm.queries import (
    load_corpus_table,
    round_trip_token_files,
    plan_weighted_mix,
)
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.session import build_session
from tillroll.sources.folders import CheckpointChain, materialize, new_work_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the `lang` column.

    Each text is scored once, without truncation; n-grams of very long texts are counted in chunks.
    """
    return filter_by_relative_score(docs, fit_language_profiles(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster and one copy of identical rows.

    Fingerprints cover the full text regardless of length. Null texts and texts with no words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match.

    Very long texts are scanned in full, in overlapping chunks. Rows that share an id are dropped together.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, reaches its weight. Texts with no words are dropped.

    Very long texts are never truncated: a copy is kept if the mix selects at least half of it.
    """
    return plan_weighted_mix(docs).apply(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write tokens for all rows, including duplicates, to `tokens-*` in the shared directory and return a listing.

    A null text is stored as just the end-of-text id, and a very long text as a single frame. Shard assignments that
    preserve the source mix in every training shard are written alongside; use `mixed_shards.read_shard` to read a shard.
    """
    return _write_stage_output(docs, new_work_folder(spark, "tokens"))


def _write_stage_output(docs: DataFrame, folder: str) -> DataFrame:
    listing_df = round_trip_token_files(docs, folder)
    write_shards(docs, folder)
    return listing_df


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def prepare_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages except the last on `documents`, checkpointing each result as Parquet in the shared directory.

    Each checkpoint is deleted once the next one is written, so only the final checkpoint remains.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    checkpoints = CheckpointChain()
    for _, stage in STAGES[:-1]:
        docs = checkpoints.advance(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return a materialized listing of the documents in the token files."""
    _, last_stage = STAGES[-1]
    return materialize(last_stage(spark, prepare_corpus(spark, sf_dir), sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write token files to the `--output` directory, and print document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token files"
    )
    args = parser.parse_args(argv)
    listing_df = _write_stage_output(
        prepare_corpus(build_session("corpus-pipeline"), args.input), args.output
    )
    listing_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
