"""Counts greedy word pieces in one pass over the letters of a word, without building the pieces.

The vocabulary is a trie.  Where the trie has no way on, a failure link leads to the node for what is left
after the pieces that are certain by then; how many those are is stored with the link.  A word thus costs
one step per byte however often the longest match has to be cut back.
"""

from __future__ import annotations

import functools
import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.texts import read_table, sliced, text_array
from fleetlens.llm.word_bpe import byte_letters

VOCABULARY = "byte_bpe_50k.json"


class PieceCounter:
    """Greedy longest-match counts over ``first`` (pieces that begin a word) and ``later`` pieces.

    ``prefix`` is put before every word, for vocabularies that spell a word's begin as a byte of its own.
    A word that the pieces cannot spell counts as one unknown piece.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes], prefix: bytes = b"", remembered: int = 400_000):
        self.step: dict[int, int] = {}  # node * 256 + byte -> node; node 0 begins a word, node 1 a later piece
        self.prefix, self.remembered = prefix, remembered
        whole: set[int] = set()
        children: list[list[tuple[int, int]]] = [[], []]
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for byte in piece:
                    following = self.step.get(node << 8 | byte)
                    if following is None:
                        following = self.step[node << 8 | byte] = len(children)
                        children.append([])
                        children[node].append((byte, following))
                    node = following
                if node > 1:
                    whole.add(node)
        #: Where a node fails to, -1 for nowhere, and how many pieces are certain on the way.
        self.fails, self.popped = [-1] * len(children), [0] * len(children)
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if node in whole:
                    self.fails[node], self.popped[node] = 1, 1
                    continue
                at, count = self.fails[parent], self.popped[parent]
                while at >= 0 and (at << 8 | byte) not in self.step:
                    count += self.popped[at]
                    at = self.fails[at]
                if at >= 0:
                    self.fails[node], self.popped[node] = self.step[at << 8 | byte], count
        self.known: dict[str, int] = {}

    def count(self, word: bytes) -> int:
        """Pieces of one word; -1 if they cannot spell it."""
        node, count, step, fails, popped = 0, 0, self.step, self.fails, self.popped
        for byte in self.prefix + word:
            following = step.get(node << 8 | byte)
            while following is None:
                if fails[node] < 0:
                    return -1
                count += popped[node]
                node = fails[node]
                following = step.get(node << 8 | byte)
            node = following
        while node > 1:
            if fails[node] < 0:
                return -1
            count += popped[node]
            node = fails[node]
        return count

    def count_texts(self, texts: Iterable[str]) -> list[tuple[int, int, int]]:
        """Words, pieces (an unknown word is one) and unknown words of each text; words end at white space."""
        if len(self.known) > self.remembered:
            self.known.clear()
        split = [t.split() for t in texts]
        for word in set().union(*split).difference(self.known):
            self.known[word] = self.count(word.encode())
        out = []
        for words in split:
            counts = list(map(self.known.__getitem__, words))
            unknown = counts.count(-1)
            out.append((len(words), sum(counts) + 2 * unknown, unknown))
        return out


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """The pieces of a byte-level ``tokenizers`` file: those spelled with a leading blank begin a word."""
    with open(path, encoding="utf-8") as f:
        vocab = json.load(f)["model"]["vocab"]
    value = {c: b for b, c in enumerate(byte_letters())}
    pieces = [bytes(value[c] for c in t) for t in vocab if all(c in value for c in t)]
    return PieceCounter((p for p in pieces if p[:1] == b" "), (p for p in pieces if p[:1] != b" "), b" ")


def count_pieces(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per document: its id, ``n_words``, ``n_tokens`` and ``n_unknown`` words.

    A null or empty text has no words.  Null and repeated ids stay as they are; other columns are left out.
    ``vocabulary`` is a byte-level ``tokenizers`` file, by default the one in the folder ``TOKENIZER_DIR`` names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in sliced(batches, text_column):
            counts = pieces.count_texts(text_array(batch.column(text_column)).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*counts))],
                                             [id_column, "n_words", "n_tokens", "n_unknown"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, n_words long, n_tokens long, n_unknown long")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Greedy word-piece counts of every document, the cheap estimate for token budgets."""
    return count_pieces(read_table(spark, folder, "documents"))
