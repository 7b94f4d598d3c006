"""Labels the words of texts by language with a linear-chain conditional random field.

A word's features are its byte n-grams, its affixes and, for words common in the training texts, the word
itself.  Transition weights between the labels of neighbouring words are learned with them, on training
sequences that switch between languages.  Forward-backward over the whole text gives each word the
probability of every language in its context; a document has the language with the largest sum of those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.texts import mixed, read_table, sliced, span_hashes, text_array

TRAINING_DOCUMENTS = 1500
TRAINING_SEQUENCES = 1200
SEQUENCE_WORDS = 48
WEIGHT_BITS = 16
LEXICON_WORDS = 5000
UNKNOWN = "und"


@dataclass
class Tagger:
    """Learned weights: one row per hashed feature and one column per language, and the transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray  # sorted hashes of the words that are a feature of their own


def letter_words(text: str) -> list[str]:
    """The lower-cased words that hold a letter."""
    return [w for w in text.lower().split() if w.isalpha() or any(map(str.isalpha, w))]


def _words_flat(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    spelled = [w.encode() for w in words]
    raw = np.frombuffer(b" " + b" ".join(spelled) + b" ", np.uint8)
    ends = np.cumsum([len(w) + 1 for w in spelled])
    return raw, np.concatenate(([1], ends[:-1] + 1)), ends


def word_features(words: list[str], lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in one array, and where those of each word start."""
    raw, starts, ends = _words_flat(words)
    wide = np.concatenate((raw, np.full(3, 32, np.uint8))).astype(np.uint64)
    pairs = wide[:-3] << np.uint64(8) | wide[1:-2]
    triples = pairs << np.uint64(8) | wide[2:-1]
    # A word's n-grams begin at the blank before it and end with its last letter.
    spans = ends - starts + 1
    at = np.repeat(starts - 1, spans) + np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
    grams = np.concatenate((pairs[at] | np.uint64(1 << 40), triples[at] | np.uint64(2 << 40)))
    owner = np.tile(np.repeat(np.arange(len(words)), spans), 2)
    size = ends - starts
    prefix = triples[starts] << np.uint64(8) | np.minimum(size, 3).astype(np.uint64)
    suffix = triples[np.maximum(ends - 3, starts - 1)] << np.uint64(8) | np.minimum(size, 3).astype(np.uint64)
    own = span_hashes(raw, starts, ends)
    known = np.flatnonzero(np.isin(own, lexicon))
    values = np.concatenate((grams, prefix | np.uint64(3 << 40), suffix | np.uint64(4 << 40), own[known]))
    owner = np.concatenate((owner, np.arange(len(words)), np.arange(len(words)), known))
    order = np.argsort(owner, kind="stable")
    return (mixed(values) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)[order], np.searchsorted(owner[order], np.arange(len(words)))


def marginals(scores: np.ndarray, transitions: np.ndarray, sizes: np.ndarray, moved: np.ndarray | None = None) -> np.ndarray:
    """Label probabilities of every word; ``scores`` holds the words of sequences of ``sizes`` one after another.

    The expected number of each transition is added to ``moved``, if given.

    All sequences step together, the longest first, so each step is one product for all that are not over.
    """
    emitted = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    order = np.argsort(-sizes, kind="stable")
    starts, lengths = (np.cumsum(sizes) - sizes)[order], sizes[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left").tolist()
    forward = np.empty_like(emitted)
    state = None
    for t, m in enumerate(active):
        at = starts[:m] + t
        state = emitted[at] if state is None else (state[:m] @ moves) * emitted[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    state = np.ones((0, scores.shape[1]))
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        at = starts[:m] + t
        if len(state) < m:
            state = np.concatenate((state, np.ones((m - len(state), scores.shape[1]))))
        both = forward[at] * state
        forward[at] = both / both.sum(axis=1, keepdims=True)
        state = state * emitted[at]
        if moved is not None and t:
            turns = forward[at - 1][:, :, None] * moves * state[:, None, :]
            moved += (turns / turns.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = state @ moves.T
        state /= state.sum(axis=1, keepdims=True)
    return forward


def fit(texts: list[tuple[str, str]], seed: int = 5, rounds: int = 60) -> Tagger | None:
    """Learns from pairs of language and text; None if none has a word with a letter.

    Training sequences are stretches of the texts, put together from languages that change at random.
    """
    rng = np.random.default_rng(seed)
    words = [(lang, own) for lang, text in texts if (own := letter_words(text))]
    if not words:
        return None
    languages = sorted({lang for lang, _ in words})
    by_language = [[own for lang, own in words if lang == k] for k in languages]
    sequences, labels = [], []
    for _ in range(TRAINING_SEQUENCES):
        own, marks = [], []
        while len(own) < SEQUENCE_WORDS:
            k = int(rng.integers(len(languages)))
            source = by_language[k][rng.integers(len(by_language[k]))]
            start, n = int(rng.integers(len(source))), int(rng.integers(4, 40))
            own += source[start:start + n]
            marks += [k] * len(source[start:start + n])
        sequences += own[:SEQUENCE_WORDS]
        labels += marks[:SEQUENCE_WORDS]
    found, index, counts = np.unique(np.array(sequences, object), return_inverse=True, return_counts=True)
    distinct = found.tolist()
    common = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    common = common[counts[common] > 2]
    raw, starts, ends = _words_flat(distinct)
    tagger = Tagger(languages, np.zeros((1 << WEIGHT_BITS, len(languages))), np.zeros((len(languages),) * 2), np.sort(span_hashes(raw, starts, ends)[common]))
    features, firsts = word_features(distinct, tagger.lexicon)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(firsts, len(features))))
    truth = np.eye(len(languages))[labels]
    sizes = np.full(TRAINING_SEQUENCES, SEQUENCE_WORDS)
    pairs = truth.reshape(TRAINING_SEQUENCES, SEQUENCE_WORDS, -1)
    moved = np.einsum("ntk,ntl->kl", pairs[:, :-1], pairs[:, 1:])
    squares = [np.full_like(tagger.weights, 1e-8), np.full_like(tagger.transitions, 1e-8)]
    for _ in range(rounds):
        scores = np.add.reduceat(tagger.weights[features], firsts)[index]
        expected = np.zeros_like(moved)
        likely = marginals(scores, tagger.transitions, sizes, expected)
        wrong = np.stack([np.bincount(index, (truth - likely)[:, k], len(distinct)) for k in range(len(languages))], axis=1)
        slope = np.stack([np.bincount(features, wrong[owner, k], 1 << WEIGHT_BITS) for k in range(len(languages))], axis=1) - 0.01 * tagger.weights
        for values, gradient, total in ((tagger.weights, slope, squares[0]), (tagger.transitions, moved - expected - 0.01 * tagger.transitions, squares[1])):
            total += gradient ** 2
            values += 0.2 * gradient / np.sqrt(total)
    return tagger


class Labeller:
    """Scores each distinct word once per task and labels texts with them; ``remembered`` bounds the words kept."""

    def __init__(self, tagger: Tagger, remembered: int = 300_000):
        self.tagger, self.remembered = tagger, remembered
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(tagger.languages)))

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of all words with a letter, text after text, and the number of words of each text."""
        split = [letter_words(t) for t in texts]
        if len(self.known) > self.remembered:
            self.known, self.scores = {}, self.scores[:0]
        new = list(set().union(*split).difference(self.known))
        if new:
            features, firsts = word_features(new, self.tagger.lexicon)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate((self.scores, np.add.reduceat(self.tagger.weights[features], firsts)))
        sizes = np.array([len(s) for s in split], np.int64)
        places = np.fromiter((i for own in split for i in map(self.known.__getitem__, own)), np.int64, sizes.sum())
        return marginals(self.scores[places], self.tagger.transitions, sizes), sizes


def predict(docs: DataFrame, tagger: Tagger | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, ``lang_pred``, ``score``, the mean probability of that language over the words, and
    ``switches``, how often the likeliest language changes from word to word.

    Texts that are null or without a letter have the language ``und`` and score 0, as has everything if
    there was nothing to learn from.  Only the text counts; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(tagger) if tagger else None
        for batch in sliced(batches, text_column, 8 << 20):
            languages, means, switches = [UNKNOWN] * len(batch), np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            if labeller:
                likely, sizes = labeller.label(text_array(batch.column(text_column)).to_pylist())
                rows = np.flatnonzero(sizes)
                if len(rows):
                    firsts = (np.cumsum(sizes) - sizes)[rows]
                    sums = np.add.reduceat(likely, firsts)
                    best = sums.argmax(axis=1)
                    means[rows] = np.clip(sums[np.arange(len(rows)), best] / sizes[rows], 0, 1)
                    top = likely.argmax(axis=1)
                    turns = np.concatenate(([0], top[1:] != top[:-1]))
                    turns[firsts] = 0
                    switches[rows] = np.add.reduceat(turns, firsts)
                    for row, k in zip(rows.tolist(), best.tolist()):
                        languages[row] = tagger.languages[k]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages), pa.array(means), pa.array(switches)], [id_column, "lang_pred", "score", "switches"])

    rows = docs.select(id_column, text_column)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[0].dataType.simpleString()}, lang_pred string, score double, switches long")


def training_texts(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> list[tuple[str, str]]:
    """Language and text of at most ``most`` labelled documents, drawn evenly by a hash of the id; one text of each id."""
    rows = docs.where("lang is not null and text is not null")
    # The ids are drawn first: a sort of whole rows would send that many texts of every partition to the driver.
    drawn = rows.select("doc_id", F.xxhash64("doc_id").alias("_at")).distinct().orderBy("_at", "doc_id").limit(most)
    texts = rows.join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).select("_at", "doc_id", "lang", "text").collect()
    return [(r.lang, r.text) for r in sorted(texts, key=lambda r: (r[0], r.doc_id))]


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside a fixed quarter of the ids, which is marked as held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    tagger = fit(training_texts(docs.where(~held_out)))
    return predict(docs, tagger).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "switches")
