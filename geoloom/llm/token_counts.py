"""Token counts of documents that keep changing.

Encoding a text is the costly part of counting its tokens, and most edits
touch little of it.  So each document has a segment tree.  Its leaves are
stretches of whole pre-tokens with their length and number of tokens, and
every inner node has the sums of its children.  An edit re-encodes the leaves
that it touches, with one character of context on each side, and updates the
sums above them.

A tokenizer splits text into pre-tokens and encodes each by itself.  With the
patterns used by byte-level tokenizers, a single space between two characters
that are not white space always begins a pre-token.  Leaves end there, so
that they can be encoded one by one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoloom.llm.arrow_text import slices

LEAF_CHARS = 1000
CUT = re.compile(r"(?<=\S) (?=\S)")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def token_counter(ranks: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each of some texts.  ``ranks`` is
    the content of a byte-pair rank file."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
    return lambda texts: [len(encoding.encode_ordinary(t)) for t in texts]


def leaf_texts(text: str) -> list[str]:
    """``text`` cut before the first fitting space after every ``LEAF_CHARS``
    characters."""
    out, start = [], 0
    while found := CUT.search(text, start + LEAF_CHARS):
        out.append(text[start:found.start()])
        start = found.start()
    return [*out, text[start:]] if start < len(text) else out


@dataclass
class SegmentTree:
    """Lengths and token counts as heaps: node ``i`` has the children
    ``2 * i`` and ``2 * i + 1``, and the second half are the leaves."""

    chars: list[int] = field(default_factory=lambda: [0, 0])
    tokens: list[int] = field(default_factory=lambda: [0, 0])

    @staticmethod
    def of(leaves: list[tuple[int, int]]) -> SegmentTree:
        width = 1 << max(0, len(leaves) - 1).bit_length()
        padded = leaves + [(0, 0)] * (width - len(leaves))
        tree = SegmentTree(*([0] * width + [leaf[i] for leaf in padded] for i in range(2)))
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where the
        leaf starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - len(self.chars) // 2, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> SegmentTree:
        """The tree with ``leaves`` in place of those from ``first`` to
        ``last``; only sums change unless there are more leaves than before."""
        width = len(self.chars) // 2
        if len(leaves) > last - first + 1:
            every = list(zip(self.chars[width:], self.tokens[width:]))
            return SegmentTree.of([x for x in every[:first] + leaves + every[last + 1:] if x[0]])
        changed = set()
        for i, leaf in enumerate(leaves + [(0, 0)] * (last - first + 1 - len(leaves)), width + first):
            self.chars[i], self.tokens[i] = leaf
            changed.add(i // 2)
        while changed and changed != {0}:
            for node in changed:
                self._add_up(node)
            changed = {node // 2 for node in changed}
        return self


def edited(text: str, tree: SegmentTree, start: int, removed: int, inserted: str,
           count: Callable[[list[str]], list[int]]) -> tuple[str, SegmentTree, int]:
    """Replace ``removed`` characters from ``start`` by ``inserted``; returns
    the new text, its tree and how many characters were encoded.

    A leaf border stays valid if the characters on both sides of its space
    are unchanged, so the re-encoded leaves reach one character further than
    the edit."""
    start = min(max(0, start), len(text))
    end = min(len(text), start + max(0, removed))
    first, low = tree.leaf_at(max(0, start - 2))
    last, at = tree.leaf_at(min(max(0, len(text) - 1), end + 1))
    high = at + tree.chars[len(tree.chars) // 2 + last]
    parts = leaf_texts(text[low:start] + inserted + text[end:high])
    tree = tree.replace(first, last, list(zip(map(len, parts), count(parts))))
    return text[:start] + inserted + text[end:], tree, sum(map(len, parts))


def _ranks(docs: DataFrame, path: str) -> str:
    """The rank file, read once by Spark; a vocabulary has a fixed size."""
    return docs.sparkSession.read.text(path, wholetext=True).first()[0]


def token_trees(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``n_tokens`` and the tree (``chars``, ``tokens``) of every row
    of ``docs``.  A null text has no tokens."""
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(docs, rank_file))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks.value)
        for batch in batches:
            for part in slices(batch, 1):
                trees = []
                for t in part.column(1).to_pylist():
                    leaves = leaf_texts(t)
                    trees.append(SegmentTree.of(list(zip(map(len, leaves), count(leaves)))))
                yield pa.record_batch([
                    part.column(0), pa.array([t.tokens[1] for t in trees], pa.int64()),
                    pa.array([t.chars for t in trees], pa.list_(pa.int32())),
                    pa.array([t.tokens for t in trees], pa.list_(pa.int32()))], names=[key, "n_tokens", "chars", "tokens"])

    read = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    rest = T.StructType.fromDDL("n_tokens long, chars array<int>, tokens array<int>")
    return read.mapInArrow(build, T.StructType([read.schema[key], *rest.fields]))


def recounted(docs: DataFrame, trees: DataFrame, edits: DataFrame, rank_file: str, key: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Apply ``edits`` to ``docs``: the key, the new ``text``, ``n_tokens`` and
    tree of every document, and ``n_encoded``, the characters encoded for it.

    ``edits`` has the key, ``step``, ``start``, ``removed`` and ``inserted``:
    from character ``start`` on, ``removed`` characters give way to the text
    ``inserted``.  The edits of a document apply one after the other in order
    of ``step``, each to the text that the one before left; positions outside
    the text are moved to its ends, and a null counts as nothing.  ``trees``
    comes from :func:`token_trees` or from here, with one row per key.
    Repeated rows of ``docs`` are edited alike.  Rows without a key or tree
    are left out, as are edits without a document.
    """
    rest = T.StructType.fromDDL("text string, n_tokens long, chars array<int>, tokens array<int>, n_encoded long")
    kind = pa.struct([("text", pa.string()), ("n_tokens", pa.int64()), ("chars", pa.list_(pa.int32())),
                      ("tokens", pa.list_(pa.int32())), ("n_encoded", pa.int64())])
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(docs, rank_file))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
    edit = F.struct("step", number("start"), number("removed"), F.coalesce("inserted", F.lit("")).alias("inserted"))
    lists = edits.groupBy(key).agg(F.array_sort(F.collect_list(edit)).alias("edits"))
    state = trees.select(key, "chars", "tokens").dropDuplicates([key]).join(lists, key, "left")
    read = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    joined = read.join(state.hint("shuffle_hash"), key).select(key, "_text", "chars", "tokens", "edits")

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks.value)
        for batch in batches:
            for part in slices(batch, 1):
                out = []
                for t, chars, tokens, changes in zip(*(part.column(i).to_pylist() for i in range(1, 5))):
                    tree, encoded = SegmentTree(chars, tokens), 0
                    for e in changes or ():
                        t, tree, n = edited(t, tree, e["start"], e["removed"], e["inserted"], count)
                        encoded += n
                    out.append({"text": t, "n_tokens": tree.tokens[1], "chars": tree.chars, "tokens": tree.tokens, "n_encoded": encoded})
                result = pa.array(out, kind)
                yield pa.record_batch([part.column(0), *result.flatten()], names=[key, *kind.names])

    return joined.mapInArrow(apply, T.StructType([read.schema[key], *rest.fields]))
