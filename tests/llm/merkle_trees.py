"""Pure-Python reference implementation of Merkle trees and inclusion proofs."""

from hashlib import sha256


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = (row[name] for name in ["doc_id", "source", "lang", "n_chars", "text"])
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    level, indices, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % fanout
            proof.append(
                (
                    "".join(level[start:index]),
                    "".join(level[index + 1 : start + fanout]),
                )
            )
        level = [
            digest(*level[start : start + fanout])
            for start in range(0, len(level), fanout)
        ]
        indices = [index // fanout for index in indices]
    return level[0], proofs


def manifest(rows: list[dict], fanout: int = 3) -> list[dict]:
    source_names = {row["source"] for row in rows}
    sources = sorted(
        source_names, key=lambda name: (name is not None, (name or "").encode())
    )
    ordered = sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0, leaf(row))
    )
    source_groups = [
        [row for row in ordered if row["source"] == source] for source in sources
    ]
    subtrees = [tree([leaf(row) for row in group], fanout) for group in source_groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fanout)
    return [
        {
            "doc_id": row["doc_id"],
            "source": row["source"],
            "position": position,
            "leaf": leaf(row),
            "subroot": subroot,
            "root": root,
            "proof": proof + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for position, (row, proof) in enumerate(zip(group, proofs))
    ]


def fold(node_hash: str, proof: list[tuple[str, str]]) -> str:
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash
