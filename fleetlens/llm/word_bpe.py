"""Encoding and decoding with a word-level byte-pair vocabulary, merged in batched array rounds.

The vocabulary file is a ``tokenizers`` JSON whose texts are normalised (NFC, lower case), split into
words without white space, and spelled in bytes with an end-of-word mark.  Because no token crosses white
space, each white-space-delimited piece always gets the same ids: a task encodes a piece once, when it
first meets it, together with all other new pieces of its batch.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import read_table, sliced, text_array

VOCABULARY = "word_bpe_49k.json"
#: Unicode white space; str.split() would also split at the separators U+001C to U+001F.
_PIECES = regex.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_EXTRA_SPLITS = regex.compile("[\x1c-\x1f]")
_NONE = np.iinfo(np.int64).max


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, or the default one in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordBpe:
    """The encoder of one vocabulary file.

    Pieces are kept with their ids.  When there are more than ``remembered``, only those survive that are met
    again before as many new ones have come.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * self.size
        for text, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(f"(?:{split['pattern']['Regex']})|\n")
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pair that starts at each place of ``at``, found by binary search over the pair keys."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.size + symbols[after]
        found = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[found] == keys) & (owner[at] == owner[after]) & (after > at), self.pair_ranks[found], _NONE)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word starts in it.

        Each round finds the pair with the lowest rank in each word, merges it wherever it stands in the word
        and looks up the pairs that the merged symbols now form.  Words without a known pair leave the
        working arrays.
        """
        sizes = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks = self._ranks(symbols, owner, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(owner))))
            over = lowest == _NONE
            if over.any():
                done.append((owner[over], symbols[over]))
                symbols, owner, ranks, lowest = symbols[~over], owner[~over], ranks[~over], lowest[~over]
                if not len(symbols):
                    break
            hit = np.flatnonzero(ranks == lowest)
            # In a run such as "aaa" the pair overlaps itself: every second place is merged, from the left.
            fresh = np.concatenate(([True], np.diff(hit) != 1))
            run_start = hit[np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))]
            hit = hit[(hit - run_start) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            merged = hit - np.arange(len(hit))
            for changed in (merged, np.maximum(merged - 1, 0)):
                ranks[changed] = self._ranks(symbols, owner, changed)
        owners = np.concatenate([o for o, _ in done]) if done else np.zeros(0, np.int64)
        ids = np.concatenate([s for _, s in done]) if done else np.zeros(0, np.int64)
        order = np.argsort(owners, kind="stable")
        return ids[order], np.searchsorted(owners[order], np.arange(len(words) + 1))

    def _learn(self, pieces: list[str]) -> None:
        """Encodes new pieces together and remembers the ids of each as little-endian unsigned 32-bit integers."""
        # Pieces hold no line break, so one stands between them through normalisation and splitting.
        text = unicodedata.normalize("NFC", "\n".join(pieces)).replace("Σ", "σ").lower()
        found = self.words.findall(text)
        number = {w: i for i, w in enumerate(dict.fromkeys(found))}
        at = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        line_break = number.pop("\n", len(number))
        ids, starts = self.merge([w.encode() for w in number])
        # Words after the line break in the list of numbers move up by one; the line break itself has no ids.
        breaks = np.flatnonzero(at == line_break)
        at -= at > line_break
        sizes = np.diff(starts)[np.minimum(at, len(number) - 1)] if number else np.zeros(len(at), np.int64)
        sizes[breaks] = 0
        ends = np.cumsum(sizes)
        spelled = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[at] - (ends - sizes), sizes)
        packed = ids[spelled].astype("<u4").tobytes()
        cuts = [0, *(4 * ends[breaks]).tolist(), len(packed)]
        self.known.update(zip(pieces, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            for token in self.special:
                if token in text:
                    text = text.replace(token, f" {token} ")
            split.append(_PIECES.findall(text) if _EXTRA_SPLITS.search(text) else text.split())
        if len(self.known) > self.remembered:
            self.known, self.older = {}, self.known
        if not self.known:
            self.known.update({t: np.array([i], "<u4").tobytes() for t, i in self.special.items()})
        new = set().union(*split).difference(self.known)
        met = new & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in met)
        new -= met
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, packed: bytes) -> str:
        """The tokens of packed ids joined by blanks, which is how a vocabulary without a decoder reads."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordBpe:
    """One encoder per vocabulary and Python process."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``ids``, its tokens as little-endian unsigned 32-bit integers.

    A null text counts as empty and has no tokens.  Null and repeated document ids stay as they are; other
    columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary_path(vocabulary))
        for batch in sliced(batches, text_column):
            ids = bpe.encode(text_array(batch.column(text_column)).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_column, "ids"])
        # The worker stays for later tasks, which may need the memory elsewhere.
        bpe.older = {}
        pa.default_memory_pool().release_unused()

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the text of the tokens in ``ids``, to the id and ids of each row; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary_path(vocabulary))
        for batch in sliced(batches, "ids"):
            texts = [bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [id_column, "ids", "decoded"])

    rows = encoded.select(id_column, "ids")
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded string")


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to compare encoders by."""
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
