"""Merkle manifests: one root hash that commits to every row of a dataset, and a short inclusion proof for each row.

Rows are the leaves of one tree per language (or another grouping column), and the roots of those trees (subroots) are
the leaves of a top-level tree. Each level is built with a pivot: conditional aggregates put each parent's children into
one column per slot. Hashing the concatenated columns gives the parent, and the other columns are a child's siblings.

Nodes are repartitioned into blocks of adjacent nodes, 256 by default, so eight levels can be built per shuffle. The
block hashes form the next tier, so a trillion-row tree needs five tiers. Only hashes are shuffled, tasks work on whole
blocks, and everything uses built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.documents import doc_id
from tillroll.operators.sequences import with_running_total
from tillroll.operators.skew import join_salted, join_skewed
from tillroll.sources.folders import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One step per level, from the leaf up: the concatenated hex hashes of the node's left and right siblings.
PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = [F.col(name).cast("string") for name in fields]
    return _hash_parts(
        *[
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        ]
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf hash and its proof. Verification needs only the row, its proof and the root."""
    return F.aggregate(
        proof, leaf, lambda node, step: _hash_parts(step["left"], node, step["right"])
    )


def concat_proof_siblings(proof: Column) -> Column:
    """Concatenate all sibling hashes in a proof, level by level and from left to right."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest from `build_manifest`. `crowns` holds each `tree`'s `subroot` and its `proof` to the `root`."""

    forest: "_Forest"
    crowns: DataFrame
    fields: Sequence[str]

    def root(self) -> str | None:
        """Return the root hash to publish, or None if the dataset is empty."""
        return self.crowns.agg(F.max("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return each row's `doc_id`, `leaf`, `subroot`, `root`, and its `proof` from leaf via subroot to root."""
        proofs_df = self.forest.with_proofs(self.forest.leaves, self.crowns)
        return proofs_df.select(
            "doc_id", F.col("hash").alias("leaf"), "subroot", "root", "proof"
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify some or all rows against the manifest, returning the `proofs` columns, `folded_root` and `verified`.

        A row is verified if its current hash and the proof for its `doc_id` reproduce the root. If several leaves
        share an id (including null), the first with a matching hash is used, falling back to the first overall. Rows
        whose id is missing from the manifest are unverified and get nulls. Each input row produces exactly one output
        row, so empty input gives empty output.
        """
        key = F.struct("doc_id").alias("key")
        first_leaf = F.min(F.struct("tree", "position", "hash"))
        row_hashes = materialize(
            documents.select(doc_id(), leaf_hash(self.fields).alias("found")).select(
                "*", key
            )
        )
        leaves = self.forest.leaves
        by_id = materialize(leaves.groupBy(key).agg(first_leaf.alias("place")))
        joined = join_skewed(row_hashes, by_id, "key", "left")
        if by_id.count() < leaves.count():
            by_hash = materialize(
                leaves.groupBy(F.col("hash").alias("found")).agg(
                    first_leaf.alias("own_place")
                )
            )
            joined = join_skewed(
                joined, by_hash, "found", "left", sample_from=row_hashes
            )
            joined = joined.withColumn("place", F.coalesce("own_place", "place"))
        proofs_df = self.forest.with_proofs(
            materialize(joined.select("doc_id", "found", "place.*")), self.crowns
        )
        computed_root = folded_root(F.col("found"), F.col("proof")).alias("folded_root")
        result = proofs_df.select(
            "doc_id",
            F.col("hash").alias("leaf"),
            "subroot",
            "root",
            "proof",
            computed_root,
        )
        return result.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    by: str = "lang",
    fanout: int = 2,
    block_nodes: int = 256,
) -> Manifest:
    """Build one Merkle tree per value of `by`, sorted by `doc_id`, and a top-level tree of subroots sorted by `by`.

    Nulls sort first, strings sort by their bytes, and duplicate ids are ordered by hash. On each level with multiple
    nodes, every group of `fanout` nodes is hashed into a parent, including a final partial group. A single leaf is its
    own root. Every row becomes a leaf, including duplicates, and texts of any length are hashed in full before any
    shuffle. An empty table has no root. `block_nodes` affects only partitioning, not the result.
    """
    if not 2 <= fanout <= block_nodes:
        raise ValueError(
            "a parent needs at least two slots, and a block room for all of them"
        )
    block_levels = _tree_height(block_nodes + 1, fanout) - 1
    tree_key = F.struct(F.col(by).cast("string").alias("name")).alias("tree")
    leaves = materialize(
        documents.select(doc_id(), tree_key, leaf_hash(fields).alias("hash"))
    )
    forest = _Forest.over(leaves, ["doc_id", "hash"], fanout, block_levels)

    subroots = materialize(
        forest.roots.select(
            F.lit(0).alias("tree"), F.col("tree").alias("subtree"), "hash"
        )
    )
    top = _Forest.over(subroots, ["subtree"], fanout, block_levels)
    root_df = top.roots.select(
        "tree", F.col("hash").alias("root"), F.array().cast(PROOF_TYPE).alias("proof")
    )
    root_proofs = top.with_proofs(top.leaves, root_df).selectExpr(
        "subtree AS tree", "hash AS subroot", "root", "proof"
    )
    return Manifest(forest, materialize(root_proofs), fields)


@dataclass(frozen=True)
class _Forest:
    """Materialized `tiers` of nodes, from leaves to roots, and the number of `levels` between consecutive tiers.

    Each node has a `tree`, a `hash`, and a zero-based `position` among the `width` nodes on its level of that tree.
    """

    tiers: Sequence[DataFrame]
    levels: Sequence[int]
    fanout: int

    @classmethod
    def over(
        cls, leaves: DataFrame, order_by: Sequence[str], fanout: int, block_levels: int
    ) -> "_Forest":
        widths = materialize(leaves.groupBy("tree").agg(F.count("*").alias("width")))
        indexed = with_running_total(leaves, ["tree"], order_by, F.lit(1), "position")
        tiers = [materialize(join_skewed(indexed, widths, "tree", sample_from=leaves))]
        levels = []
        height = _tree_height(
            widths.agg(F.zeroifnull(F.max("width"))).first()[0], fanout
        )
        for start_level in range(0, height, block_levels):
            levels.append(min(block_levels, height - start_level))
            blocks = _build_subtrees(tiers[-1], fanout, levels[-1])
            tiers.append(
                materialize(blocks.select("tree", "position", "width", "hash"))
            )
        return cls(tiers, levels, fanout)

    @property
    def leaves(self) -> DataFrame:
        return self.tiers[0]

    @property
    def roots(self) -> DataFrame:
        return self.tiers[-1]

    def with_proofs(
        self, places: DataFrame, root_proofs: DataFrame, tier: int = 0
    ) -> DataFrame:
        """Join node positions in a tier to their trees' `root_proofs`, extending each `proof` to start at the node."""
        if tier == len(self.levels):
            return join_skewed(places, root_proofs, "tree", "left")
        block_size = self.fanout ** self.levels[tier]
        parents = self.with_proofs(
            self.tiers[tier + 1].select("tree", "position"), root_proofs, tier + 1
        )
        # Blocks are far larger than Spark estimates from their nodes, so they must never be broadcast.
        blocks = _build_subtrees(
            self.tiers[tier], self.fanout, self.levels[tier]
        ).select("tree", "block", "below")
        blocks = (
            blocks.hint("merge")
            .join(parents.withColumnRenamed("position", "block"), ["tree", "block"])
            .hint("merge")
        )
        joined = join_salted(
            places.withColumn("block", _int_divide("position", block_size)),
            blocks,
            ["tree", "block"],
            "left",
        )
        block_proof = F.get("below", (F.col("position") % block_size).cast("int"))
        return joined.withColumn("proof", F.concat(block_proof, "proof")).drop(
            "block", "below"
        )


def _build_subtrees(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Return the ancestors `levels` levels above `nodes`, each with the proofs from those nodes up to it in `below`."""
    level = nodes.select(
        "tree",
        "position",
        "width",
        "hash",
        _int_divide("position", fanout**levels).alias("block"),
    )
    level = level.repartition("tree", "block").withColumn(
        "below", F.array(F.array().cast(PROOF_TYPE))
    )
    for _ in range(levels):
        level = _build_parent_level(level, fanout)
    return level


def _build_parent_level(children: DataFrame, fanout: int) -> DataFrame:
    """Build the next level by pivoting children into slots. The root of a finished tree passes through unchanged."""

    def pivot_slot(name: str, slot: int) -> Column:
        return F.first(
            F.when(F.col("position") % fanout == slot, F.col(name)), True
        ).alias(f"{name}_{slot}")

    def extend_proofs(slot: int) -> Column:
        siblings = F.struct(
            _concat_parts(slots[:slot]).alias("left"),
            _concat_parts(slots[slot + 1 :]).alias("right"),
        )
        return F.transform(
            F.coalesce(f"below_{slot}", F.array()),
            lambda proof: F.concat(proof, F.array(siblings)),
        )

    slots = [F.col(f"hash_{slot}") for slot in range(fanout)]
    needs_parent = F.col("width") > 1
    pivoted = children.groupBy(
        "tree", "block", _int_divide("position", fanout).alias("parent")
    ).agg(
        F.max("width").alias("width"),
        *[
            pivot_slot(name, slot)
            for name in ("hash", "below")
            for slot in range(fanout)
        ],
    )
    return pivoted.select(
        "tree",
        "block",
        F.col("parent").alias("position"),
        _int_divide(F.col("width") + fanout - 1, fanout).alias("width"),
        F.when(needs_parent, _hash_parts(*slots)).otherwise(slots[0]).alias("hash"),
        F.when(needs_parent, F.concat(*map(extend_proofs, range(fanout))))
        .otherwise(F.col("below_0"))
        .alias("below"),
    )


def _tree_height(width: int, fanout: int) -> int:
    """Return the number of levels needed to reduce `width` nodes to a single root."""
    return next(levels for levels in count() if fanout**levels >= width)


def _concat_parts(parts: Sequence[Column]) -> Column:
    return F.concat_ws("", F.lit(""), *parts)


def _hash_parts(*parts: Column) -> Column:
    return F.sha2(_concat_parts(parts), 256)


def _int_divide(dividend: Column | str, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
