"""Pure-Python reference implementation of the Merkle manifest, with each tree level held in a list."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

Proof = list[dict[str, str]]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def hash_leaf(*fields) -> str:
    return digest(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def fold(node: str, proof: Proof) -> str:
    for step in proof:
        node = digest(step["left"] + node + step["right"])
    return node


def build_merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[Proof]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                {
                    "left": "".join(groups[group_index][:offset]),
                    "right": "".join(groups[group_index][offset + 1 :]),
                }
            )
        nodes, leaves_per_node = [
            digest("".join(group)) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def build_manifest(rows: list[dict], fan_out: int = 16) -> list[dict]:
    """Return the (doc_id, source, leaf) rows with their subroot, root and inclusion proof added."""

    def sort_key(row: dict) -> tuple:
        source, doc_id = row["source"], row["doc_id"]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id or 0,
            row["leaf"],
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["source"])
    ]
    subtrees = [
        build_merkle_tree([row["leaf"] for row in group], fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        row | {"subroot": subroot, "root": root, "proof": leaf_proof + subroot_proof}
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]
