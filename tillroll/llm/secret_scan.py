"""Incremental secret scanning across all file versions, scanning each distinct text only once per rule.

Each text is a content-addressed *blob*, identified by its SHA-256. A ledger records the rule versions that each blob
was scanned with and their findings, including empty results. A run scans only the (blob, rule version) pairs missing
from the ledger, then joins the findings back to every path and version. Copies, renames and unchanged files therefore
cost one hash, and editing a rule reruns only that rule. The ledger stores offsets, never the secrets themselves.

Each run appends a folder to the ledger. Once enough accumulate, they are compacted into a new generation, which bounds
the number of folders a run reads. Earlier generations are no longer used and may be deleted.
"""

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import Batches
from tillroll.llm.documents import sanitized_text
from tillroll.llm.patterns import Rule
from tillroll.operators.sizes import fits_broadcast
from tillroll.operators.skew import join_skewed
from tillroll.sources import folders, sinks

# Generic secrets: a value assigned to a credential-like name, a cloud access key id and a long hexadecimal key.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats: PEM private keys, JSON web tokens, GitHub and Slack tokens, and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", skip=r"eyJ[\w-]*"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES

MAX_RUNS_PER_GENERATION = 32
_MERGED_RUN_NAME = "scan-merged"

_FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LEDGER_SCHEMA = pa.schema(
    {
        "blob": pa.binary(),
        "rules": pa.list_(pa.string()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


def rule_version(rule: Rule) -> str:
    """Return a version id that hashes every field of the rule. A `check` is tracked only by name and `revision`."""
    definition = vars(rule) | {"check": rule.check and rule.check.__qualname__}
    return f"{rule.kind}-{hashlib.sha256(repr(definition).encode()).hexdigest()[:12]}"


def scan_secrets(
    versions_df: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's `keys`, such as a path and a commit, and the `spans` that the rules match in its full `text`.

    Spans (`kind`, `start`, `end`) use code point offsets and are ordered by start, then by rule. The ledger at
    `ledger_path` is created or appended to; an interrupted run commits nothing. Null text is treated as empty and has
    no spans. The output has one row per input row, even with null or duplicate keys, and is empty for empty input.
    """
    rules_by_version = {rule_version(rule): rule for rule in rules}
    if not rules_by_version:
        raise ValueError("a scan needs a rule")
    key = F.struct(*keys)
    blob = F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")
    # The key hash salts the skewed join when many paths share one blob.
    refs_df = folders.materialize(
        versions_df.select(key.alias("key"), F.xxhash64(key).alias("spread"), blob)
    )

    spark = versions_df.sparkSession
    generation = _open_generation(spark, ledger_path)
    pending_df = folders.materialize(
        _find_pending_scans(
            refs_df, _read_runs(spark, generation), list(rules_by_version)
        )
    )
    if pending_df.count():
        blobs_df = _join_pending_texts(
            versions_df.select(blob, sanitized_text()), pending_df
        )
        scanned_df = blobs_df.mapInArrow(
            partial(_scan, rules=rules_by_version), from_arrow_schema(_LEDGER_SCHEMA)
        )
        sinks.write_once(
            scanned_df,
            folders.join_path(generation, folders.generate_unique_name("scan")),
        )

    spans_df = folders.materialize(
        _collect_spans_by_blob(_read_runs(spark, generation), rules_by_version)
    )
    return join_skewed(refs_df, spans_df, "blob", "left").select(
        "key.*", F.coalesce("spans", F.array()).alias("spans")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Return one row per completed run and scanned `blob`, with the versions of the `rules` used and the `findings`."""
    return _read_runs(
        spark,
        _generation_folder(ledger_path, _get_latest_generation(spark, ledger_path)),
    )


def _generation_folder(ledger_path: str, generation: int) -> str:
    return (
        folders.join_path(ledger_path, f"generation-{generation:08d}")
        if generation
        else ledger_path
    )


def _get_latest_generation(spark: SparkSession, ledger_path: str) -> int:
    """Return the latest generation number, ignoring a generation whose initial compaction is incomplete."""
    generation = int(
        (
            folders.get_last_matching(spark, ledger_path, "generation-*") or "0"
        ).removeprefix("generation-")
    )
    merged_path = folders.join_path(
        _generation_folder(ledger_path, generation), _MERGED_RUN_NAME
    )
    return (
        generation - 1
        if generation and not sinks.is_complete(spark, merged_path)
        else generation
    )


def _open_generation(spark: SparkSession, ledger_path: str) -> str:
    """Return the generation folder to read and append to, compacting into a new one if the latest is full."""
    latest = _get_latest_generation(spark, ledger_path)
    current_path = _generation_folder(ledger_path, latest)
    next_path = _generation_folder(ledger_path, latest + 1)
    if folders.count_matching(spark, current_path, "scan-*") < MAX_RUNS_PER_GENERATION:
        return current_path
    sinks.write_once(
        _read_runs(spark, current_path), folders.join_path(next_path, _MERGED_RUN_NAME)
    )
    return next_path


def _read_runs(spark: SparkSession, generation: str) -> DataFrame:
    run_paths = [
        folders.join_path(generation, name)
        for name in folders.list_matching(spark, generation, "scan-*")
    ]
    completed_paths = [path for path in run_paths if sinks.is_complete(spark, path)]
    schema = from_arrow_schema(_LEDGER_SCHEMA)
    return (
        spark.read.schema(schema).parquet(*completed_paths)
        if completed_paths
        else sinks.empty_table(spark, schema)
    )


def _find_pending_scans(
    refs_df: DataFrame, ledger_df: DataFrame, rule_versions: list[str]
) -> DataFrame:
    """Return each `blob` that still needs scanning, with the `rules` it has not been scanned with."""
    scanned_df = ledger_df.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    pending_rules = F.array_except(
        F.lit(rule_versions), F.coalesce("seen", F.array())
    ).alias("rules")
    blob_rules_df = (
        refs_df.select("blob")
        .distinct()
        .join(scanned_df, "blob", "left")
        .select("blob", pending_rules)
    )
    return blob_rules_df.where(F.size("rules") > 0)


def _join_pending_texts(texts_df: DataFrame, pending_df: DataFrame) -> DataFrame:
    """Join pending blobs to their texts. A small pending set (the usual case) is broadcast so no other text shuffles."""
    if fits_broadcast(pending_df):
        return texts_df.join(F.broadcast(pending_df), "blob").dropDuplicates(["blob"])
    return texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")


def _scan(batches: Batches, rules: Mapping[str, Rule]) -> Batches:
    for batch in batches:
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(batch.num_rows)]
        row_ids = np.repeat(np.arange(batch.num_rows), batch["rules"].value_lengths())
        pending = batch["rules"].flatten()
        for version, rule in rules.items():
            rows = row_ids[np.asarray(pc.equal(pending, version))]
            texts = (
                batch["text"]
                if len(rows) == batch.num_rows
                else batch["text"].take(rows)
            )
            for row, start, end in rule.find(texts):
                findings[rows[row]].append((version, start, end))
        yield pa.record_batch(
            [batch["blob"], batch["rules"], findings], schema=_LEDGER_SCHEMA
        )


def _collect_spans_by_blob(
    ledger_df: DataFrame, rules: Mapping[str, Rule]
) -> DataFrame:
    """Collect each blob's findings for these rule versions, deduplicated in case concurrent runs scanned the blob."""
    versions = F.lit(list(rules))
    kinds = F.lit([rule.kind for rule in rules.values()])
    rule_position = F.array_position(versions, F.col("rule")).cast("int").alias("place")

    def resolve_kind(span: Column) -> Column:
        kind = F.element_at(kinds, span["place"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    findings_df = ledger_df.select("blob", F.inline("findings")).where(
        F.col("rule").isin(list(rules))
    )
    # Each collected set is bounded by the text length times the number of rules.
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", rule_position, "end")))
    return findings_df.groupBy("blob").agg(
        F.transform(sorted_spans, resolve_kind).alias("spans")
    )
