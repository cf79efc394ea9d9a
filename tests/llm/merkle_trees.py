"""Reference Merkle trees over document rows, built level by level in plain Python."""

import hashlib
from collections import defaultdict


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(doc_id, text, lang=None, source=None, n_chars=None):
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_tree(nodes, fan_out):
    """Return the root hash and each leaf's inclusion proof, as ``(left siblings, right siblings)`` per level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes, positions = [digest(*siblings) for siblings in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_expected_proofs(rows, fan_out=2):
    """Return ``(doc_id, leaf, subroot, root, proof)`` for each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2] if len(row) > 2 else None].append((row[0], hash_leaf(*row)))
    sorted_groups = [
        sorted(groups[lang], key=lambda entry: (entry[0] is not None, entry))
        for lang in sorted(
            groups, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [
        build_tree([leaf for _, leaf in entries], fan_out) for entries in sorted_groups
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (*entry, subroot, root, proof + subroot_proof)
        for entries, (subroot, proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for entry, proof in zip(entries, proofs)
    ]


def folded(node_hash, proof):
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash
