"""Language identification by unigrams over word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability in a language is the sum over all ways to cut it into
pieces, computed by the forward algorithm for many distinct words at once.  The
piece probabilities come from expectation maximisation on labelled texts.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from passoire.llm.samples import fold, smallest_hashes
from passoire.llm.words import PUNCTUATION, mix, split_words

UNKNOWN = "und"
WORD_START = "▁"
#: Longer words are learned from in stretches of this many characters.  They are scored as a whole.
STRETCH = 32
#: Words are looked through this many places at a time.
PLACES = 4096
#: Probability of a character that no piece covers, and the floor of every piece.
RARE = 1e-8
LETTER = re.compile(r"[^\W\d_]")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[str]:
    """The lower-case pieces of a SentencePiece vocabulary that can stand in a word."""
    model = SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({p.lower() for p in map(model.id_to_piece, plain) if p and WORD_START not in p[1:]})


def _characters(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1)
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


class PieceIndex:
    """Finds the piece, if any, at every place of many words."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        keys = np.zeros(self.size, np.uint64)
        for n in {len(p) for p in pieces}:
            at = [i for i, p in enumerate(pieces) if len(p) == n]
            keys[at] = self._runs(_characters([pieces[i] for i in at]), n)[:, 0]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.near = np.zeros(1 << 20, bool)
        self.near[(keys >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _runs(characters: np.ndarray, n: int) -> np.ndarray:
        places = characters.shape[1] - n + 1
        out = np.zeros((len(characters), places), np.uint64)
        for i in range(n):
            out = out * _BASE + characters[:, i : i + places]
        return mix(out + np.uint64(n))

    def find(self, characters: np.ndarray) -> list[np.ndarray]:
        """For each length n from 1, the piece of n characters at every place; ``size`` means none."""
        out = []
        for n in range(1, min(self.longest, characters.shape[1]) + 1):
            runs = self._runs(characters, n)
            ids = np.full(runs.shape, self.size, np.int32)
            likely = self.near[(runs >> np.uint64(44)).astype(np.int64)]
            keys = runs[likely]
            at = np.minimum(np.searchsorted(self.keys, keys), self.size - 1)
            ids[likely] = np.where(self.keys[at] == keys, self.order[at], self.size)
            out.append(ids)
        return out


def stretches(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words with their start marked, cut where they are too long, and the word each part is of."""
    if all(len(w) < STRETCH for w in words):
        return [WORD_START + w for w in words], np.arange(len(words))
    parts = [(p[i : i + STRETCH], k) for k, w in enumerate(words) for p in [WORD_START + w] for i in range(0, len(p), STRETCH)]
    return [p for p, _ in parts], np.array([k for _, k in parts])


def by_length(parts: list[str]) -> Iterator[np.ndarray]:
    """Positions of parts in groups of one length, or of nearly one for those longer than a stretch."""
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    long = lengths > STRETCH
    lengths[long] = np.ceil(STRETCH * 1.2 ** np.ceil(np.log(lengths[long] / STRETCH) / np.log(1.2)))
    order = np.argsort(lengths, kind="stable")
    yield from (g for g in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(g))


def forward(ids: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """For every place in the words, the summed probability of all segmentations up to it, per language."""
    words, width = ids[0].shape
    total = np.zeros((width + 1, words, chances.shape[1]))
    total[0] = 1
    for end in range(1, width + 1):
        total[end] = total[end - 1] * RARE
        for n in range(1, min(end, len(ids)) + 1):
            total[end] += total[end - n] * chances[ids[n - 1][:, end - n]]
    return total


@dataclass
class LanguageModel:
    """Piece probabilities, one column per language; the last row, no piece, is zero."""

    languages: list[str]
    index: PieceIndex
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of every word in each language, over all its segmentations."""
        marked = [WORD_START + w for w in words]
        out = np.zeros((len(words), len(self.languages)))
        for group in by_length(marked):
            width = max(len(marked[i]) for i in group)
            for chosen in np.array_split(group, len(group) * width // 400_000 + 1):
                out[chosen] = self._summed([marked[i] for i in chosen])
        return out

    def _summed(self, words: list[str]) -> np.ndarray:
        """The forward algorithm for words of similar length.

        Only the sums at the last places are kept, as many as the longest piece has
        characters.  They are scaled up again and again, so that long words do not
        end in sums of 0.
        """
        characters = _characters(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ending = set(lengths.tolist())
        out = np.zeros((len(words), len(self.languages)))
        scale = np.zeros_like(out)
        recent = deque([np.ones_like(out)], self.index.longest)
        for start in range(0, characters.shape[1], PLACES):
            before = max(0, start - self.index.longest)
            ids = self.index.find(characters[:, before : start + PLACES])
            some = [(i != self.index.size).any(0) for i in ids]
            for end in range(start + 1, min(start + PLACES, characters.shape[1]) + 1):
                total = recent[0] * RARE
                for n, earlier in enumerate(recent, 1):
                    at = end - n - before
                    if n <= len(ids) and some[n - 1][at]:
                        total += earlier * self.chances[ids[n - 1][:, at]]
                recent.appendleft(total)
                if end in ending:
                    done = lengths == end
                    out[done] = np.log(total[done]) + scale[done]
                if end % 16 == 0:
                    scale += np.log(total)
                    recent = deque([r / total for r in recent], self.index.longest)
        return out

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of every text and its probability against the others; unknown if none was learned."""
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column))
        texts = pc.utf8_lower(column)
        words = split_words(texts, PUNCTUATION)
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        scores = self.word_scores([words.text(i).decode("utf-8", "replace") for i in first])
        total = np.zeros((len(column), len(self.languages)))
        rows = np.repeat(np.arange(len(column)), np.diff(words.rows))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(rows, scores[which, k], len(column)) if len(rows) else 0
        best = total.argmax(1)
        chance = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        lettered = [bool(t and LETTER.search(t)) for t in column.to_pylist()]
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], np.where(lettered, chance, 0.0)


def fit(samples: list[tuple[str, str]], pieces: list[str], rounds: int = 3) -> LanguageModel:
    """Piece probabilities by expectation maximisation on (text, language) samples."""
    languages = sorted({lang for _, lang in samples})
    index = PieceIndex(pieces)
    chances = np.full((index.size + 1, len(languages)), 1 / index.size)
    chances[-1] = 0
    for k, lang in enumerate(languages):
        words = split_words(pc.utf8_lower(pa.array([t for t, own in samples if own == lang], pa.string())), PUNCTUATION)
        _, first, times = np.unique(words.hashes, return_index=True, return_counts=True)
        parts, owner = stretches([words.text(i).decode("utf-8", "replace") for i in first])
        groups = [(g, index.find(_characters([parts[i] for i in g]))) for g in by_length(parts)]
        for _ in range(rounds):
            counts = np.full(index.size + 1, RARE)
            own = chances[:, k : k + 1]
            for group, ids in groups:
                ahead = forward(ids, own)[:, :, 0]
                back = forward([_mirrored(i) for i in ids], own)[:, :, 0]
                width, weight = len(ahead) - 1, times[owner[group]] / ahead[-1]
                for n, found in enumerate(ids, 1):
                    for at in range(found.shape[1]):
                        share = ahead[at] * own[found[:, at], 0] * back[width - at - n] * weight
                        counts += np.bincount(found[:, at], share, index.size + 1)
            counts[-1] = 0
            chances[:, k] = np.maximum(counts / counts.sum(), RARE)
            chances[-1, k] = 0
    return LanguageModel(languages, index, chances)


def _mirrored(ids: np.ndarray) -> np.ndarray:
    """Pieces as they stand when the words are read from their ends."""
    return ids[:, ::-1]


def learn(docs: DataFrame, pieces_path: str, sample_documents: int = 2000, longest: int = 20_000, held_out: int = 1, folds: int = 3) -> LanguageModel:
    """Fit on up to ``sample_documents`` labelled texts per run, of up to ``longest`` characters, outside the held-out part."""
    known = docs.where(F.col("lang").isNotNull() & F.length("text").between(1, longest) & (fold("doc_id", folds) != held_out))
    rows = smallest_hashes(known.select("doc_id", "text", "lang"), sample_documents, "doc_id", "text", "lang").collect()
    return fit([(r.text, r.lang) for r in rows], read_pieces(pieces_path))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``; texts that are NULL or have no letter are ``und`` with score 0."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def run(column: pa.Array) -> pa.Array:
        names, scores = model.predict(column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run(text)


def identify_documents(spark: SparkSession, source_dir: str, pieces_path: str | None = None) -> DataFrame:
    """The language of every text of ``documents``, learned outside the held-out third.

    The vocabulary defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = learn(docs, pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = docs.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
