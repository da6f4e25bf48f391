"""A Merkle manifest of a dataset: one root that commits to every row, and a short inclusion proof for each row.

Rows are the leaves of one tree per source, and the roots of those trees are the leaves of a top-level tree. A parent
is the SHA-256 of its children's hex digests, so each child fills exactly one SHA-256 input block. A `ParentNode`
caches the hash state before each child. To recompute the root for a replacement leaf, it resumes from the state before
that leaf's slot and hashes only the replacement and its right siblings.

Hash states cannot be serialized, so the trees are split into *blocks* of a few levels, and a task holds one block at a
time. In the bottom-up pass, the blocks of one *tier* produce the nodes of the next. In the top-down pass, each block
receives the proof of its top node, once for all its leaves. There is no limit on the size or number of sources.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
)

from filmlake.llm.groups import SaltedGroups
from filmlake.llm.tasks import map_groups
from filmlake.operators.keyed import lookup, union_all
from filmlake.operators.ordering import number_rows
from filmlake.runtime import materialize

INTACT = "intact"
ALTERED = "altered"
MISSING = "missing"
UNLISTED = "unlisted"

_DIGEST_HEX_LENGTH = 64
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_PROOF_ARROW_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
# `position` is a node's index among the `size` nodes of its tree in that tier. _TOP identifies the tree of subroots.
_NODES_SCHEMA = "tree long, position long, size long, digest string"
_TOP = -1
# Sentinel position of the header row, which carries a block's proof.
_HEADER = -1
_ROWS_PER_BATCH = 512

# The concatenated digests of a node's left siblings and of its right siblings.
ProofStep = tuple[bytes, bytes]


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof, so that a single row can be verified without the full dataset."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


class ParentNode:
    """An internal node built from the concatenated digests of its ``children``. Caches the hash state before each."""

    def __init__(self, children: bytes):
        state = hashlib.sha256()
        self._states = []
        self.steps = []
        for start in range(0, len(children), _DIGEST_HEX_LENGTH):
            self._states.append(state.copy())
            self.steps.append(
                (children[:start], children[start + _DIGEST_HEX_LENGTH :])
            )
            state.update(children[start : start + _DIGEST_HEX_LENGTH])
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Compute the node's digest with the child at ``slot`` replaced, without rehashing its left siblings."""
        state = self._states[slot].copy()
        state.update(replacement + self.steps[slot][1])
        return state.hexdigest().encode()


@dataclass(frozen=True)
class TreeShape:
    """The number of children per parent and of levels per block. Only ``fan_out`` affects the digests."""

    fan_out: int = 16
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A parent needs room for two children, and a block for one level"
            )

    @property
    def block_nodes(self) -> int:
        return self.fan_out**self.block_levels

    def levels_above(self, node_count: int) -> int:
        """Return the number of levels needed to reduce ``node_count`` nodes to a single root."""
        levels = 0
        while self.fan_out**levels < node_count:
            levels += 1
        return levels


class _Block:
    """Consecutive nodes of one tree and all their ancestors, both within the block and rebuilt from its proof."""

    def __init__(self, rows: pa.Table, shape: TreeShape):
        has_header = rows["position"][0].as_py() == _HEADER
        self.nodes = rows.slice(has_header)
        self.size = self.nodes["size"][0].as_py()
        self.digests = digests = self.nodes["digest"].cast(pa.binary()).to_pylist()

        self._fan_out, self._levels = shape.fan_out, []
        for _ in range(min(shape.levels_above(self.size), shape.block_levels)):
            offsets = range(0, len(digests), shape.fan_out)
            self._levels.append(
                [
                    ParentNode(b"".join(digests[start : start + shape.fan_out]))
                    for start in offsets
                ]
            )
            digests = [parent.digest for parent in self._levels[-1]]

        self.root, self._above = digests[0], []
        for step in rows["proof"][0].as_py() if has_header else ():
            parent = ParentNode(
                step["left"].encode() + self.root + step["right"].encode()
            )
            self._above.append((parent, len(step["left"]) // _DIGEST_HEX_LENGTH))
            self.root = parent.digest

    def ancestors(self, index: int) -> list[tuple[ParentNode, int]]:
        """Return the path from a node up to the root as (parent, child slot) pairs."""
        block_path = []
        for parents in self._levels:
            index, slot = divmod(index, self._fan_out)
            block_path.append((parents[index], slot))
        return block_path + self._above

    def proof(self, index: int) -> list[ProofStep]:
        return [parent.steps[slot] for parent, slot in self.ancestors(index)]

    def fold(self, index: int, replacement: bytes) -> bytes:
        for parent, slot in self.ancestors(index):
            replacement = parent.fold(slot, replacement)
        return replacement

    def slices(self) -> Iterator[tuple[range, pa.Table]]:
        """Yield (indexes, nodes) in batches sized so that their proofs take a few megabytes."""
        for start in range(0, len(self.nodes), _ROWS_PER_BATCH):
            batch = self.nodes.slice(start, _ROWS_PER_BATCH)
            yield range(start, start + len(batch)), batch


class Manifest:
    """A dataset's ordered ``leaves``, together with the ``headers`` that hold the proof for each block of leaves."""

    def __init__(
        self, leaves: DataFrame, headers: DataFrame, root: str | None, shape: TreeShape
    ):
        self._leaves = leaves
        self._headers = headers
        self._shape = shape
        self.root = root

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        leaf_column: str = "leaf",
        id_column: str = "doc_id",
        source_column: str = "source",
        shape: TreeShape = TreeShape(),
    ) -> Manifest:
        """Build a manifest from rows that contain their `leaf_digest`. All columns are kept, so drop the text first.

        Sources are sorted bytewise and leaves by id, nulls first in both. Rows with the same id are sorted by digest,
        and duplicate rows each get a leaf. A null leaf is treated as the digest of the empty string. A node without
        siblings is still hashed into a parent unless it is the root of its tree. For empty input, ``root`` is None.
        """
        digest = coalesce(col(leaf_column), sha2(lit(""), 256))
        records = rows.select(
            struct("*"), source_column, id_column, digest, monotonically_increasing_id()
        )
        records = materialize(records.toDF("row", "source", "id", "digest", "item"))
        numbered, _ = number_rows(
            records, ["source", "id", "digest", "item"], "number", after=-1
        )
        with_tree = SaltedGroups(
            numbered, ["source"], "number", tree=F.min("number"), size=count("*")
        ).attach()
        leaves = with_tree.selectExpr(
            "row", "source", "id", "tree", "number - tree AS position", "size", "digest"
        )
        leaves = materialize(leaves)

        tiers, subroots = _build_tiers(leaves, shape)
        subroots, source_count = number_rows(subroots, ["tree"], "rank", after=-1)
        top_leaves = subroots.selectExpr(
            f"{_TOP}L AS tree", "rank AS position", f"{source_count}L AS size", "digest"
        )
        top_tiers, roots = _build_tiers(top_leaves, shape)
        root_row = roots.first()

        subroot_proofs = _build_proofs(
            top_leaves, _descend(top_tiers, None, shape), shape
        ).selectExpr("position AS rank", "proof")
        tree_proofs = materialize(
            subroots.join(subroot_proofs, "rank").select(
                "tree", "position", "tier", "proof"
            )
        )
        return cls(
            leaves,
            _descend(tiers, tree_proofs, shape),
            root_row and root_row["digest"],
            shape,
        )

    def save(self, folder: str) -> None:
        """Write the manifest to a folder that does not exist yet. It takes at most a few hundred bytes per row."""
        self._leaves.write.parquet(f"{folder}/leaves")
        self._headers.write.parquet(f"{folder}/headers")
        summary = [(self.root, self._shape.fan_out, self._shape.block_levels)]
        schema = "root string, fan_out int, block_levels int"
        self._leaves.sparkSession.createDataFrame(summary, schema).coalesce(
            1
        ).write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        root, *shape = spark.read.parquet(f"{folder}/summary").first()
        return cls(
            spark.read.parquet(f"{folder}/leaves"),
            spark.read.parquet(f"{folder}/headers"),
            root,
            TreeShape(*shape),
        )

    def proofs(
        self, replacement: Callable[[Column], Column] | None = None
    ) -> DataFrame:
        """Return each ``row`` as a struct, with its ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

        The proof has one step per level with the ``left`` and ``right`` siblings. ``replacement`` derives a new leaf
        from the row, and ``folded_root`` is the root recomputed with only that row's leaf replaced, or null if the new
        leaf is null. By default, each row's own leaf is used.
        """
        replacement_leaf = (
            col("digest") if replacement is None else replacement(col("row"))
        )
        return self._folded(
            self._leaves.withColumn("replacement", replacement_leaf), with_proofs=True
        )

    def verify(
        self, snapshot: DataFrame, leaf_column: str = "leaf", id_column: str = "doc_id"
    ) -> DataFrame:
        """Verify a later snapshot, returning (id, status, folded_root) for each manifest row and each unlisted id.

        A manifest row is intact if the current leaf for its id reproduces the root, altered if not, and missing if the
        id is absent. If an id has several current leaves, the one matching the manifest is used, or else the minimum.
        """
        current_leaves = materialize(
            snapshot.select(id_column, leaf_column)
            .toDF("id", "digest")
            .dropna(subset="digest")
        )
        distinct_leaves = current_leaves.distinct().withColumn("same", col("digest"))
        min_digests = current_leaves.groupBy("id").agg(F.min("digest").alias("least"))
        leaves = lookup(
            lookup(self._leaves, distinct_leaves, ["id", "digest"], "left"),
            min_digests,
            "id",
            "left",
        )
        leaves = leaves.withColumns(
            {"row": struct("id"), "replacement": coalesce("same", "least")}
        )

        status = when(isnull("folded_root"), MISSING).when(
            col("folded_root") == lit(self.root), INTACT
        )
        listed = self._folded(leaves, with_proofs=False)
        listed = listed.select(
            "row.id", status.otherwise(ALTERED).alias("status"), "folded_root"
        )
        unlisted = (
            min_digests.select("id")
            .subtract(self._leaves.select("id"))
            .withColumn("status", lit(UNLISTED))
        )
        return union_all([listed, unlisted]).withColumnRenamed("id", id_column)

    def _folded(self, leaves: DataFrame, with_proofs: bool) -> DataFrame:
        shape = self._shape

        def recompute_roots(block: _Block) -> Iterator[pa.Table]:
            subroot_path = block.ancestors(0)[: shape.levels_above(block.size)]
            subroot = subroot_path[-1][0].digest if subroot_path else block.digests[0]
            for indexes, nodes in block.slices():
                replacements = nodes["replacement"].cast(pa.binary()).to_pylist()
                roots = [
                    None if leaf is None else block.fold(index, leaf)
                    for index, leaf in zip(indexes, replacements)
                ]
                columns = {
                    "row": nodes["row"],
                    "leaf": nodes["digest"],
                    "subroot": pa.repeat(subroot.decode(), len(nodes)),
                    "root": pa.repeat(block.root.decode(), len(nodes)),
                    "proof": pa.array(
                        [
                            block.proof(index) if with_proofs else None
                            for index in indexes
                        ],
                        _PROOF_ARROW_TYPE,
                    ),
                    "folded_root": pa.array(roots, pa.string()),
                }
                yield pa.table(columns)

        row_ddl = leaves.select("row").schema.toNullable().toDDL()
        schema = f"{row_ddl}, leaf string, subroot string, root string, proof {_PROOF_SCHEMA}, folded_root string"
        return _map_blocks(
            leaves.drop("source", "id", "same", "least"),
            self._headers,
            shape,
            recompute_roots,
            schema,
        )


def _map_blocks(
    nodes: DataFrame,
    headers: DataFrame | None,
    shape: TreeShape,
    func: Callable[[_Block], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block of ``nodes``. ``headers`` holds their proofs, keyed by tree and block position."""

    def process_blocks(blocks: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for rows in blocks
            for result in func(_Block(rows, shape))
            for batch in result.to_batches()
        )

    rows = nodes.withColumn("block", expr(f"position div {shape.block_nodes}"))
    if headers is not None:
        rows = union_all(
            [
                rows,
                headers.selectExpr(
                    "tree", "position AS block", f"{_HEADER}L AS position", "proof"
                ),
            ]
        )
    return map_groups(rows, ["tree", "block"], ["position"], process_blocks, schema)


def _build_tiers(
    nodes: DataFrame, shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees bottom-up. Return each tier's nodes, and each tree's root with the ``tier`` that produced it."""

    def emit_block_root(block: _Block) -> Iterator[pa.Table]:
        first_node = block.nodes.slice(0, 1)
        size = -(-block.size // shape.block_nodes)
        columns = {
            "tree": first_node["tree"],
            "position": first_node["block"],
            "size": [size],
            "digest": [block.root.decode()],
        }
        yield pa.table(columns)

    tiers, roots = [], []
    while not tiers or not nodes.isEmpty():
        nodes = nodes.select("tree", "position", "size", "digest")
        block_roots = materialize(
            _map_blocks(nodes, None, shape, emit_block_root, _NODES_SCHEMA).hint(
                "rebalance"
            )
        )
        roots.append(block_roots.filter("size = 1").withColumn("tier", lit(len(tiers))))
        tiers.append(nodes)
        nodes = block_roots.filter("size > 1")
    return tiers, union_all(roots)


def _descend(
    tiers: Sequence[DataFrame], root_proofs: DataFrame | None, shape: TreeShape
) -> DataFrame | None:
    """Propagate proofs top-down, starting from ``root_proofs`` if given, and return the lowest tier's block proofs."""
    headers = None
    for tier_index in reversed(range(len(tiers))):
        proof_dfs = (
            []
            if root_proofs is None
            else [root_proofs.filter(col("tier") == tier_index).drop("tier")]
        )
        if tier_index + 1 < len(tiers):
            proof_dfs.append(_build_proofs(tiers[tier_index + 1], headers, shape))
        headers = union_all(proof_dfs) if proof_dfs else None
    return headers


def _build_proofs(
    nodes: DataFrame, headers: DataFrame | None, shape: TreeShape
) -> DataFrame:
    def emit_proofs(block: _Block) -> Iterator[pa.Table]:
        for indexes, batch in block.slices():
            proofs = pa.array(
                [block.proof(index) for index in indexes], _PROOF_ARROW_TYPE
            )
            yield batch.select(["tree", "position"]).append_column("proof", proofs)

    return _map_blocks(
        nodes,
        headers,
        shape,
        emit_proofs,
        f"tree long, position long, proof {_PROOF_SCHEMA}",
    )
