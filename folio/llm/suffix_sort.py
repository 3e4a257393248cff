"""Deep-shallow sorting of strings that may share long beginnings.

Strings are first split by blocks of bytes down to a shallow depth, as in
multikey quicksort with a block as the character. What is still equal there has
a long common beginning, and is ordered by a blind trie: a tree that looks only
at the bytes where strings part, and checks each new string against one leaf.
"""

from __future__ import annotations

BLOCK = 16
SHALLOW_BLOCKS = 4


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    size = min(len(a), len(b))
    a, b = a[:size], b[:size]
    if a == b:
        return size
    different = int.from_bytes(a, "big") ^ int.from_bytes(b, "big")
    return size - (different.bit_length() + 7) // 8


def _byte(text: bytes, at: int) -> int:
    return text[at] if at < len(text) else -1


def blind_trie_order(texts: list[bytes], members: list[int]) -> list[int]:
    """Members in the order of their strings.

    An inner node is [depth, {byte: child}, any leaf below]; a leaf is a list of
    members with equal strings.
    """
    root: list = [members[0]]
    leaves = {id(root): True}
    for member in members[1:]:
        text, node = texts[member], root
        while id(node) not in leaves:
            node = node[1].get(_byte(text, node[0])) or node[2]
        known = texts[node[0]]
        if known == text:
            node.append(member)
            continue
        depth = common_prefix(known, text)
        leaf = [member]
        leaves[id(leaf)] = True
        parent, node = None, root
        while id(node) not in leaves and node[0] < depth:
            parent, node = node, node[1][_byte(text, node[0])]
        if id(node) not in leaves and node[0] == depth:
            node[1][_byte(text, depth)] = leaf
            continue
        some = node if id(node) in leaves else node[2]
        inner = [depth, {_byte(texts[some[0]], depth): node, _byte(text, depth): leaf}, some]
        if parent is None:
            root = inner
        else:
            parent[1][_byte(text, parent[0])] = inner
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if id(node) in leaves:
            order += node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return order


def deep_shallow_order(texts: list[bytes]) -> list[int]:
    """Positions of the strings in sorted order."""
    order: list[int] = []
    stack = [(list(range(len(texts))), 0)]
    while stack:
        members, block = stack.pop()
        if len(members) == 1:
            order += members
        elif block == SHALLOW_BLOCKS:
            order += blind_trie_order(texts, members)
        else:
            parts: dict[bytes, list[int]] = {}
            for member in members:
                parts.setdefault(texts[member][block * BLOCK : (block + 1) * BLOCK], []).append(member)
            stack += [(parts[key], block + 1) for key in sorted(parts, reverse=True)]
    return order
