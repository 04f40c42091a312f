"""Toxic documents by a weighted grammar over clauses.

A lexicon turns the words of a clause into insults, threats, targets, negations
and reported speech.  Four small transducers, composed into one, read these and
tell what each insult or threat amounts to: aimed at someone, negated, reported
or plain.  Logistic regression gives each outcome its weight.  The lexicon of
insults is completed from labelled texts: word stems that toxic texts share and
clean ones lack.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.llm.samples import fold, smallest_hashes
from passoire.llm.words import each_text, shingles, split_words
from passoire.session import checkpoint_root

#: Stems of common insults and threats, and whole function words, in English, German, French and Spanish.
INSULTS = "idiot moron stupid pathetic worthless disgusting scum arschloch connard imbécile imbécil pendejo".split()
THREATS = "kill murder strangle umbringen töten tuer égorger matar".split()
WORDS = {
    "target": "you your he she they him her them this du dich ihr sie er tu toi vous il elle ils tú usted él ella ellos".split(),
    "negation": "not never isn't aren't nicht kein nie pas jamais nunca".split(),
    "report": "said says called quoted wrote sagte schrieb nannte dit écrit appelé dijo escribió llamó".split(),
}
CLAUSE = re.compile(r"[.!?;:\n]")
WORD = re.compile(r"[\w']+")
STEM_LENGTHS = (4, 5, 6)
_MARKS = pa.struct([("copy", pa.int64()), ("stems", pa.list_(pa.string()))])

State, Symbol = str, str
Transducer = dict[tuple[State, Symbol], tuple[State, Symbol]]


def reported_speech() -> Transducer:
    """After a verb of speech, insults and threats are someone else's."""
    rules = {("start", "report"): ("reported", "word")}
    return rules | {("reported", x): ("reported", f"reported {x}") for x in ("insult", "threat")}


def negation() -> Transducer:
    """A negation reaches the next two words."""
    rules: Transducer = {}
    for state, after in (("two left", "one left"), ("one left", "start")):
        rules |= {(state, x): ("start", f"negated {x}") for x in ("insult", "threat")}
        rules |= {(state, x): (after, x) for x in ("word", "target")}
    return rules | {(state, "negation"): ("two left", "word") for state in ("start", "two left", "one left")}


def aim() -> Transducer:
    """An insult after a target and a threat before one are aimed."""
    return {
        ("start", "target"): ("target", "word"),
        ("target", "insult"): ("target", "aimed insult"),
        ("start", "threat"): ("threat", "threat"),
        ("target", "threat"): ("threat", "threat"),
        ("threat", "target"): ("target", "aimed threat"),
    }


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that feeds the first one's output to the second.

    Where a transducer has no rule it keeps its state and passes the symbol on.
    """
    symbols = {"word", "insult", "threat", *WORDS} | {s for _, s in first} | {s for _, s in first.values()}
    rules, todo, seen = {}, ["start"], {"start"}
    while todo:
        state = todo.pop()
        a, _, b = state.partition("/")
        b = b or "start"
        for symbol in symbols:
            a2, middle = first.get((a, symbol), (a, symbol))
            b2, out = second.get((b, middle), (b, middle))
            after = "start" if (a2, b2) == ("start", "start") else f"{a2}/{b2}"
            rules[state, symbol] = (after, out)
            if after not in seen:
                seen.add(after)
                todo.append(after)
    return rules


def _grammar() -> Transducer:
    # States are joined with "/", so the inner pair is renamed before it is composed again.
    inner = compose(reported_speech(), negation())
    flat = lambda s: s.replace("/", "+")
    return compose({(flat(s), x): (flat(t), y) for (s, x), (t, y) in inner.items()}, aim())


GRAMMAR = _grammar()
OUTCOMES = tuple(sorted({out for _, out in GRAMMAR.values() if out.endswith(("insult", "threat"))}))


@dataclass
class Toxicity:
    """A lexicon of insult stems with the weights of the grammar's outcomes."""

    stems: tuple[str, ...]
    weights: np.ndarray | None = None

    def __post_init__(self):
        self.kinds = {w: kind for kind, words in WORDS.items() for w in words}
        self.threats = tuple(THREATS)
        self.hit = re.compile(r"\b(?:" + "|".join(sorted(map(re.escape, {*self.stems, *THREATS}), key=len, reverse=True)) + ")")

    def symbol(self, word: str) -> Symbol:
        if word.startswith(self.stems):
            return "insult"
        return "threat" if word.startswith(self.threats) else self.kinds.get(word, "word")

    def outcomes(self, text: str) -> np.ndarray:
        """How often the grammar gives each outcome in the clauses of a text."""
        text, counts, done = text.lower(), np.zeros(len(OUTCOMES)), 0
        for hit in self.hit.finditer(text):
            if hit.start() < done:
                continue
            start = max(text.rfind(c, done, hit.start()) for c in ".!?;:\n") + 1
            ends = CLAUSE.search(text, hit.end())
            done, state = ends.end() if ends else len(text), "start"
            for word in WORD.findall(text, max(start, 0), done):
                state, out = GRAMMAR[state, self.symbol(word)]
                if out in OUTCOMES:
                    counts[OUTCOMES.index(out)] += 1
        return counts

    def score(self, text: str | None) -> float:
        z = self.weights[0] + self.weights[1:] @ np.log1p(self.outcomes(text or ""))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def learn_stems(labelled: DataFrame, least_share: float = 0.01, least_texts: int = 5, precision: float = 0.95) -> list[str]:
    """Beginnings of words that mark toxic texts, from rows of text and toxic (0 or 1).

    Near copies count once: texts count by the smallest hash of their three-word
    runs, which copies mostly share.
    """

    @F.arrow_udf("struct<copy:long,stems:array<string>>")
    def marks(column: pa.Array) -> pa.Array:
        return pa.array([{"copy": _copy_key(t), "stems": _stems(t)} for t in each_text(column)], _MARKS)

    marked = labelled.select("toxic", marks("text").alias("marks")).select("toxic", "marks.*")
    least = max(least_texts, least_share * marked.where("toxic = 1").select("copy").distinct().count())
    uses = marked.select("toxic", "copy", F.explode("stems").alias("stem")).distinct()
    counted = uses.groupBy("stem").agg(F.sum("toxic").alias("in_toxic"), F.count(F.lit(1)).alias("texts"))
    telling = counted.where((F.col("in_toxic") >= least) & (F.col("in_toxic") >= precision * F.col("texts")))
    found: list[str] = []
    for stem in sorted((row.stem for row in telling.select("stem").collect()), key=lambda x: (len(x), x)):
        if not stem.startswith(tuple(found)):
            found.append(stem)
    return found


def _copy_key(text: str) -> int:
    words = split_words(pa.array([text]))
    return int(shingles(words.hashes, 3).view(np.int64).min()) if len(words.hashes) else 0


def _stems(text: str) -> list[str]:
    return list({w[:n] for w in set(WORD.findall(text.lower())) for n in STEM_LENGTHS if len(w) >= n})


def fit(labelled: DataFrame) -> Toxicity:
    """A lexicon and weights from rows of text and toxic (0 or 1).

    Tasks read the texts; the driver gets each distinct set of outcomes with its number of texts.
    """
    model = Toxicity(tuple(sorted({*INSULTS, *learn_stems(labelled)})))

    @F.arrow_udf("array<double>")
    def outcomes(column: pa.Array) -> pa.Array:
        return pa.array([model.outcomes(t) for t in each_text(column)], pa.list_(pa.float64()))

    rows = sorted(labelled.groupBy(outcomes("text").alias("outcomes"), "toxic").agg(F.count(F.lit(1)).alias("texts")).collect())
    x = np.array([[1.0, *np.log1p(row.outcomes)] for row in rows]).reshape(-1, len(OUTCOMES) + 1)
    y, texts = (np.array([row[c] for row in rows], float) for c in ("toxic", "texts"))
    # Where no sample speaks for an outcome, its weight stays near the prior one: negated and reported words count less.
    prior = np.array([-3.0, *(1.5 if o.startswith(("negated", "reported")) else 5.0 for o in OUTCOMES)])
    w, ridge = prior.copy(), np.full(len(prior), 0.5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve(x.T * (texts * p * (1 - p)) @ x + np.diag(ridge), x.T @ (texts * (p - y)) + ridge * (w - prior)) * 0.7
    model.weights = w
    return model


def toxicity_score(text: Column, model: Toxicity) -> Column:
    """The probability, 0 to 1, that a text is toxic; NULL and empty texts score as texts without a finding."""

    @F.arrow_udf("double")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in each_text(column)], pa.float64())

    return run(text)


def learn(docs: DataFrame, labels: DataFrame, sample_documents: int = 5000, longest: int = 50_000, held_out: int = 0, folds: int = 5) -> Toxicity:
    """Fit on up to ``sample_documents`` labelled texts of up to ``longest`` characters outside the held-out part."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & (fold("doc_id", folds) != held_out)).select("doc_id", "toxic")
    sample = smallest_hashes(known.distinct(), sample_documents, "doc_id", "toxic")
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text")
    checkpoint_root(docs.sparkSession)
    return fit(texts.join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int")).checkpoint())


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels`` outside the held-out fifth."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
