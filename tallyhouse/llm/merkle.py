"""Merkle trees of documents: equal roots mean equal texts, and differing subtrees locate edits.

The levels are document, section, paragraph and sentence, so edits can be located even within a long
paragraph. Sections use content-defined chunking: they end at a blank line or after about one in
eight paragraphs, chosen by digest. An insertion therefore doesn't shift later boundaries.

Trees are serialized in preorder. Each node stores its digest, length in code points and number of
descendants.
"""

from __future__ import annotations

import re
import struct
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.frames import make_arrow_udf, text_column

_DIGEST_BYTES = 16
_NODE = f"<{_DIGEST_BYTES}sII"
_NODE_BYTES = struct.calcsize(_NODE)
_PARAGRAPHS_PER_SECTION = 8
# Both patterns keep their separators so that the leaves cover the entire text.
_PARAGRAPH = re.compile(r"[^\n]*\n\s*|[^\n]+")
_SENTENCE = re.compile(r"(?=.)(?:[^.!?。]++|[.!?](?!\s))*+[.!?。]?\s*", re.DOTALL)

Node = tuple[bytes, int, int]


def build_merkle_tree(column: str = "text") -> Column:
    """Build the Merkle tree of each text. Null is treated as empty text, giving a childless root.

    Rows are processed independently, so duplicates get equal trees, other columns are ignored, and
    empty input gives empty output. Each text is held in memory in full, and its tree takes 24 bytes
    per sentence.
    """
    return make_arrow_udf(build_tree, "binary")(text_column(column))


def get_root_hash(tree: Column | str) -> Column:
    """Return a tree's root hash as 32 hexadecimal digits, for use as a grouping or join key."""
    return F.lower(F.hex(F.substring(tree, 1, _DIGEST_BYTES)))


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two trees, returning a struct of their similarity and the removed and added spans.

    Similarity (`likeness`) is roughly the fraction of both texts covered by shared subtrees. It is
    1 only for equal texts, and 0 if they share no sentence. Spans exclude text that was only moved
    or duplicated. They are in code points, with an exclusive end. Returns null if a tree is null.
    """
    spans_type = "array<struct<start: long, end: long>>"
    return make_arrow_udf(
        _diff_trees, f"likeness double, removed {spans_type}, added {spans_type}"
    )(old, new)


def build_tree(text: str) -> bytes:
    sections, paragraphs, section_chars = [], [], 0
    for paragraph in _PARAGRAPH.findall(text):
        sentences = [
            struct.pack(
                _NODE, sha256(b"t" + sentence.encode()).digest(), len(sentence), 0
            )
            for sentence in _SENTENCE.findall(paragraph)
        ]
        paragraphs.append(_build_parent(b"p", sentences, len(paragraph)))
        section_chars += len(paragraph)
        if (
            paragraph.count("\n") > 1
            or paragraphs[-1][0] % _PARAGRAPHS_PER_SECTION == 0
        ):
            sections.append(_build_parent(b"s", paragraphs, section_chars))
            paragraphs, section_chars = [], 0
    if paragraphs:
        sections.append(_build_parent(b"s", paragraphs, section_chars))
    return _build_parent(b"d", sections, len(text))


def _build_parent(level: bytes, children: list[bytes], n_chars: int) -> bytes:
    """Serialize a parent node and its subtrees. The hash includes `level` for domain separation."""
    digest = sha256(
        b"".join([level, *[child[:_DIGEST_BYTES] for child in children]])
    ).digest()
    descendants = b"".join(children)
    return (
        struct.pack(_NODE, digest, n_chars, len(descendants) // _NODE_BYTES)
        + descendants
    )


def _diff_trees(
    old: bytes | None, new: bytes | None
) -> tuple[float, list, list] | None:
    if old is None or new is None:
        return None
    if old[:_DIGEST_BYTES] == new[:_DIGEST_BYTES]:
        return 1.0, [], []
    old_nodes, new_nodes = (
        list(struct.iter_unpack(_NODE, tree)) for tree in (old, new)
    )
    removed = _find_unmatched_spans(old_nodes, new_nodes)
    added = _find_unmatched_spans(new_nodes, old_nodes)
    total_chars = old_nodes[0][1] + new_nodes[0][1]
    shared_chars = total_chars - sum(end - start for start, end in removed + added)
    # Count the root mismatch as one code point so that a pure reordering scores below 1.
    return shared_chars / (total_chars + 1), removed, added


def _find_unmatched_spans(
    nodes: list[Node], other_nodes: list[Node]
) -> list[tuple[int, int]]:
    """Return the merged spans of leaves missing from the other tree, skipping shared subtrees."""
    other_digests = {digest for digest, _, _ in other_nodes}
    spans, index, position = [], 0, 0
    while index < len(nodes):
        digest, n_chars, n_descendants = nodes[index]
        index += 1
        if digest in other_digests:
            index = index + n_descendants
            position = position + n_chars
        elif n_chars and not n_descendants:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            position += n_chars
            spans.append((start, position))
    return spans
