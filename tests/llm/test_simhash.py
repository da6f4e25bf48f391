from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from filmlake.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples, write_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_link_near_duplicates_matches_brute_force(spark, data_dir, tmp_path):
    docs = read_table_rows(data_dir, "documents")
    docs += [
        {"doc_id": -1 - doc["doc_id"], "text": doc["text"] + " Postscript."}
        for doc in docs[:100]
    ]
    write_rows(tmp_path / "documents.parquet", "doc_id long, text string", docs)
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    components = reference_components(fingerprints, 3)
    actual = collect_sorted_tuples(
        queries.link_near_duplicates(spark, str(tmp_path)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert len(set(components.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    ("radius", "tile_rows"), [(1, 1000), (3, 1000), (3, 8), (4, 1000)]
)
def test_links_exactly_the_fingerprints_within_hamming_radius(spark, radius, tile_rows):
    rng = random.Random(radius)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centers = [rng.getrandbits(64) for _ in range(300)]
    pairs = [
        fingerprint
        for i, center in enumerate(centers)
        for fingerprint in (center, flip_random_bits(center, i % 6))
    ]
    dense_cluster = [flip_random_bits(2**64 - 1, rng.randrange(4)) for _ in range(300)]
    fingerprints = dict(enumerate(pairs + dense_cluster))
    fingerprints_df = spark.createDataFrame(
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
        "id long, fingerprint long",
    )
    actual = collect_sorted_tuples(
        simhash.link_fingerprints(fingerprints_df, radius, tile_rows),
        "id",
        "component_id",
    )
    assert actual == sorted(reference_components(fingerprints, radius).items())


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (20, "ONE"), (None, "one")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "fingerprint", "turn"
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(
        {doc_id: bits for doc_id, bits in fingerprints.items() if doc_id is not None}, 3
    )
    actual = [tuple(row) for row in simhash.near_duplicates(docs_df).collect()]
    assert Counter(actual) == Counter(
        (doc_id, to_signed_int64(fingerprints[doc_id]), components.get(doc_id))
        for doc_id, _ in rows
    )

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, 0, 3, 4, 5, 6, 7, 8]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert (
        simhash.drop_near_duplicates(
            spark.createDataFrame([], "doc_id long, text string")
        ).collect()
        == []
    )
