from __future__ import annotations

import pytest
from pyspark.sql.functions import col, sha2

from filmlake.llm.manifest import (
    Manifest,
    ParentNode,
    TreeShape,
    compute_root_from_proof,
    leaf_digest,
)
from tests.llm import plain_manifest as plain
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows, collect_sorted_tuples

LEAVES_SCHEMA = "doc_id long, source string, leaf string"


def make_leaves(sizes: dict[str | None, int]) -> list[dict]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        {"doc_id": 50 - i, "source": source, "leaf": plain.hash_leaf(i)}
        for i, source in enumerate(sources)
    ]


def test_leaf_digest_frames_fields_by_byte_length(spark):
    rows = [(-i or None, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "-"])]
    actual = (
        spark.createDataFrame(rows, "doc_id long, text string")
        .select(leaf_digest("doc_id", "text"))
        .collect()
    )
    assert [row[0] for row in actual] == [plain.hash_leaf(*row) for row in rows]


def test_fold_reuses_cached_hash_state_without_mutating_it():
    children = [plain.hash_leaf(i) for i in range(5)]
    parent = ParentNode("".join(children).encode())
    replacement = plain.hash_leaf("other")
    parent.steps = [(None, right) for _, right in parent.steps]
    for slot in [*range(5)] * 2:
        expected = plain.digest(
            "".join([*children[:slot], replacement, *children[slot + 1 :]])
        )
        assert parent.fold(slot, replacement.encode()).decode() == expected
        assert parent.fold(slot, children[slot].encode()) == parent.digest


@pytest.mark.parametrize(
    ("sizes", "shape"),
    [
        ({"only": 1}, TreeShape()),
        ({"hot": 4097, None: 16, "": 17, "￿": 1, "😀": 256, "Z": 2}, TreeShape()),
        (
            {f"source {size}": size for size in (1, 2, 3, 4, 8, 9, 10, 27, 28, 30)},
            TreeShape(3, 1),
        ),
    ],
)
def test_roots_proofs_and_folds_match_reference_merkle_tree(spark, sizes, shape):
    rows = make_leaves(sizes)
    manifest = Manifest.build(
        make_df(spark, LEAVES_SCHEMA, rows).repartition(5), shape=shape
    )
    proofs_df = manifest.proofs(replacement=lambda row: sha2(row["leaf"], 256))
    expected = plain.build_manifest(rows, shape.fan_out)
    assert manifest.root == expected[0]["root"]
    assert_same_rows(
        proofs_df.select("row.doc_id", "row.source", *proofs_df.columns[1:]),
        [
            row | {"folded_root": plain.fold(plain.digest(row["leaf"]), row["proof"])}
            for row in expected
        ],
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = make_leaves({"a": 3, None: 2})
    rows += [
        rows[0],
        rows[1] | {"leaf": plain.hash_leaf("x")},
        rows[2] | {"doc_id": None},
        rows[3] | {"leaf": None},
    ]
    input_df = with_conflicting_columns(
        make_df(spark, LEAVES_SCHEMA, rows),
        "digest",
        "tree",
        "position",
        "proof",
        "item",
    )
    proofs_df = Manifest.build(input_df).proofs()
    assert_same_rows(proofs_df.select("row.*"), input_df)
    expected = plain.build_manifest(
        [row | {"leaf": row["leaf"] or plain.digest("")} for row in rows]
    )
    assert_same_rows(
        proofs_df.select(
            "row.doc_id", "row.source", "leaf", "subroot", "root", "proof"
        ),
        expected,
    )
    roots = (
        proofs_df.select(
            "folded_root", compute_root_from_proof(col("leaf"), col("proof"))
        )
        .distinct()
        .collect()
    )
    assert roots == [(expected[0]["root"],) * 2]


def test_saved_manifest_detects_altered_missing_and_unlisted_rows(spark, tmp_path):
    rows = make_leaves({"a": 20, "b": 1})
    Manifest.build(make_df(spark, LEAVES_SCHEMA, rows), shape=TreeShape(2, 3)).save(
        str(tmp_path / "manifest")
    )
    manifest = Manifest.load(spark, str(tmp_path / "manifest"))
    modified_rows = [
        rows[1] | {"leaf": plain.hash_leaf("edited")},
        *rows[2:],
        rows[2],
        rows[3] | {"doc_id": 99},
    ]
    status_df = manifest.verify(make_df(spark, LEAVES_SCHEMA, modified_rows))
    assert collect_sorted_tuples(
        status_df.filter("status != 'intact'"), "doc_id", "status"
    ) == [
        (49, "altered"),
        (50, "missing"),
        (99, "unlisted"),
    ]
    folded_roots = {
        row["doc_id"]: row["folded_root"] for row in collect_rows(status_df)
    }
    assert (
        len(folded_roots) == 22
        and folded_roots[49]
        == plain.build_manifest([rows[0], *modified_rows[:20]], 2)[0]["root"]
    )


def test_empty_manifest_has_no_root(spark):
    manifest = Manifest.build(make_df(spark, LEAVES_SCHEMA, []))
    assert manifest.root is None and manifest.proofs().collect() == []
    assert collect_sorted_tuples(
        manifest.verify(make_df(spark, LEAVES_SCHEMA, make_leaves({"a": 1}))),
        "doc_id",
        "status",
    ) == [(50, "unlisted")]
