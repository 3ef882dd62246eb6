"""Toxicity scores from a learned lexicon, matched with spelling errors and read in context.

The lexicon is learned from labelled documents: words, and stems of inflected
words, that occur in many different contexts of toxic documents and hardly in clean ones.
Matching intersects a trie of the words with a Levenshtein automaton, so a
term is found with one wrong, missing or added character.  Each hit is weighed by the words
around it: quoted and reported terms count less than terms aimed at someone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.llm.common import held_out, read_table, stored, training_rows

WORDS = re.compile(r"\w+")
# Words by which a term is reported instead of used, and by which it is aimed at someone.
REPORTING = frozenset("said says wrote writes called calls quote quoted term word slur insult dit écrit mot sagte schrieb wort dijo escribió palabra".split())
ADDRESSING = frozenset("you your you're u ur yourself tu toi vous du dich dein ihr usted ustedes eres".split())
QUOTES = "\"“”„«»‘’'`"
WINDOW_WORDS = 5
REMEMBERED_WORDS = 200_000


@dataclass
class Lexicon:
    """Terms matched as whole words with spelling errors, and stems matched as beginnings of words."""

    terms: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    # Words of clean documents that are one error away from a term or begin with a stem.
    ordinary: frozenset[str] = frozenset()


class TermMatcher:
    """Finds how close a word is to the lexicon: 1.0 for a term or stem, less for a misspelling, 0.0 for other words.

    A state is a set of (trie node, errors so far); states and their
    transitions are made when a word first needs them, so that nearly every
    word is settled after a few dictionary lookups.
    """

    MISSPELLED = 0.7
    # Terms shorter than this must be spelled right.
    LEAST_FUZZY = 5

    def __init__(self, lexicon: Lexicon):
        self.ordinary = lexicon.ordinary
        self.stems = tuple(lexicon.stems)
        self.next: list[dict[str, int]] = [{}]  # trie
        self.ends: set[int] = set()
        self.exact = frozenset(lexicon.terms)
        for term in lexicon.terms:
            if len(term) >= self.LEAST_FUZZY:
                node = 0
                for c in term:
                    if c not in self.next[node]:
                        self.next.append({})
                        self.next[node][c] = len(self.next) - 1
                    node = self.next[node][c]
                self.ends.add(node)
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.members: list[frozenset] = []
        self.accepts: list[bool] = []
        self.dead = self.state(set())
        self.start = self.state({(0, 0)})

    def state(self, pairs: set[tuple[int, int]]) -> int:
        # A missing character: step down the trie without reading.
        full = frozenset(pairs | {(child, 1) for node, errors in pairs if not errors for child in self.next[node].values()})
        if full not in self.states:
            self.states[full] = len(self.members)
            self.members.append(full)
            self.moves.append({})
            self.accepts.append(any(node in self.ends for node, _ in full))
        return self.states[full]

    def move(self, state: int, c: str) -> int:
        after = set()
        for node, errors in self.members[state]:
            if c in self.next[node]:
                after.add((self.next[node][c], errors))
            if not errors:
                after.add((node, 1))  # an added character
                after.update((child, 1) for child in self.next[node].values())  # a wrong one
        target = self.moves[state][c] = self.state(after)
        return target

    def __call__(self, word: str) -> float:
        if word in self.exact:
            return 1.0
        if self.stems and word.startswith(self.stems):
            return 0.0 if word in self.ordinary else 1.0
        state, moves, dead = self.start, self.moves, self.dead
        for c in word:
            state = moves[state].get(c, -1) if c in moves[state] else self.move(state, c)
            if state == dead:
                return 0.0
        return self.MISSPELLED if self.accepts[state] and word not in self.ordinary else 0.0


class ToxicityScorer:
    """Evidence of toxicity in a text, and the score it gives."""

    def __init__(self, lexicon: Lexicon, weight: float = 3.0, bias: float = -3.0):
        self.match = TermMatcher(lexicon)
        self.weight, self.bias = weight, bias
        self.clean: set[str] = set()
        self.hits: dict[str, float] = {}

    def evidence(self, text: str | None) -> float:
        """Sum of the hits' weights, each between 0 and 1.5."""
        if not text:
            return 0.0
        text = text.lower()
        words = set(WORDS.findall(text))
        for word in words - self.clean:
            if word not in self.hits:
                near = self.match(word)
                if near:
                    self.hits[word] = near
                else:
                    self.clean.add(word)
        found = words & self.hits.keys()
        if len(self.clean) > REMEMBERED_WORDS:
            self.clean.clear()
        if not found:
            return 0.0
        spans = [m.span() for m in WORDS.finditer(text)]
        total = 0.0
        for at, (start, end) in enumerate(spans):
            if text[start:end] in found:
                total += self.hits[text[start:end]] * self.context(text, spans, at)
        return total

    @staticmethod
    def context(text: str, spans: list[tuple[int, int]], at: int) -> float:
        """0.2 for a quoted and reported term, 0.5 for either, 1.5 for one aimed at the reader, else 1."""
        first, last = max(0, at - WINDOW_WORDS), min(len(spans), at + WINDOW_WORDS + 1)
        before, after = text[spans[first][0]:spans[at][0]], text[spans[at][1]:spans[last - 1][1] + 1]
        quoted = any(before.count(q) % 2 or (before[-1:] == q) for q in QUOTES if q in before) and any(q in after for q in QUOTES)
        around = {text[s:e] for s, e in spans[first:last]}
        reported = not around.isdisjoint(REPORTING)
        if quoted or reported:
            return 0.2 if quoted and reported else 0.5
        return 1.5 if not around.isdisjoint(ADDRESSING) else 1.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weight * np.log1p(self.evidence(text)))))


def _word_counts(sample: DataFrame) -> DataFrame:
    """(word, before, toxic, docs): documents with ``word``; in toxic ones, by the word before it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str, int], int] = {}
            for text, label in zip(batch["text"], batch["label"]):
                words = WORDS.findall((text or "").lower())
                pairs = set(zip(words, ["", *words])) if label else {(w, "") for w in set(words)}
                for word, before in pairs:
                    seen[word, before, label] = seen.get((word, before, label), 0) + 1
            rows = [(*key, n) for key, n in seen.items()]
            yield pd.DataFrame(rows, columns=["word", "before", "toxic", "docs"])

    counted = sample.mapInPandas(count, "word string, before string, toxic int, docs long")
    return counted.groupBy("word", "before", "toxic").agg(F.sum("docs").alias("docs"))


def learn_lexicon(sample: DataFrame, contexts: int = 5, purity: float = 0.97, most_terms: int = 5000) -> Lexicon:
    """Terms and stems from labelled texts (text, label).

    A term needs ``contexts`` different words before it in toxic documents, which
    one passage copied many times doesn't give, and ``purity`` of its documents must
    be toxic beyond the share that chance gives.  Stems need the same from at least four words
    that share them.  At most ``most_terms`` of each, the most frequent first.
    """
    words = stored(
        _word_counts(sample).groupBy("word").agg(
            F.sum("toxic").alias("contexts"), F.sum((1 - F.col("toxic")) * F.col("docs")).alias("clean")
        ),
        "toxicity-words",
    )
    enough = (F.col("contexts") >= contexts) & (F.col("contexts") >= purity * (F.col("contexts") + F.col("clean")))
    terms = words.where(enough & (F.length("word") >= 3)).orderBy(F.desc("contexts"), "word").limit(most_terms)
    terms = [r["word"] for r in terms.collect()]

    # Words that clean documents use too don't speak for or against the stem they begin with.
    common = F.col("clean") >= F.greatest(F.lit(2), 0.3 * F.col("contexts"))
    prefixes = words.where((F.length("word") >= 4) & ~(common & (F.col("contexts") > 0))).select(
        F.explode(F.expr("transform(sequence(4, least(length(word), 12)), n -> substring(word, 1, n))")).alias("stem"), "contexts", "clean"
    )
    prefixes = prefixes.groupBy("stem").agg(
        F.sum("contexts").alias("contexts"), F.sum("clean").alias("clean"), F.sum((F.col("contexts") > 1).cast("int")).alias("words")
    )
    stems = prefixes.where((F.col("contexts") >= 0.9 * (F.col("contexts") + F.col("clean"))) & (F.col("contexts") >= 2 * contexts) & (F.col("words") >= 4))
    stems = {r["stem"]: r["contexts"] for r in stems.orderBy(F.desc("contexts"), "stem").limit(most_terms).collect()}
    # Of stems that begin nearly the same words, the longest; of nested ones, the widest.
    longest = [s for s in stems if not any(o != s and o.startswith(s) and stems[o] >= 0.9 * stems[s] for o in stems)]
    widest = [s for s in longest if not any(o != s and s.startswith(o) for o in longest)]

    lexicon = Lexicon([t for t in terms if not t.startswith(tuple(widest))] if widest else terms, sorted(widest))
    matcher = TermMatcher(lexicon)

    @F.pandas_udf("boolean")
    def misspelled(batch: pd.Series) -> pd.Series:
        return batch.map(lambda word: 0 < matcher(word) < 1).astype(bool)

    inflected = F.col("word").rlike("^(" + "|".join(lexicon.stems) + ")") if lexicon.stems else F.lit(False)
    near = words.where("clean > 0").where(F.when(inflected, common).otherwise(misspelled("word")))
    lexicon.ordinary = frozenset(r["word"] for r in near.select("word").collect())  # neighbours of the lexicon
    return lexicon


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> ToxicityScorer:
    """A scorer learned from about ``rows`` labelled documents outside the held-out quarter."""
    sample = stored(training_rows(docs, labels, "toxic", rows), "toxicity-sample")
    scorer = ToxicityScorer(learn_lexicon(sample))

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.evidence).astype(float)

    found = sample.select("label", evidence("text").alias("evidence")).toPandas()  # two numbers per sampled row
    x, y = np.log1p(found["evidence"].to_numpy()), found["label"].to_numpy(float)
    # Logistic calibration by Newton's steps, held near the starting weights where labels are few.
    theta = prior = np.array([scorer.weight, scorer.bias])
    design, strength = np.column_stack([x, np.ones_like(x)]), 1.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ theta))
        gradient = design.T @ (p - y) + strength * (theta - prior)
        hessian = (design * (p * (1 - p))[:, None]).T @ design + strength * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return ToxicityScorer(Lexicon(sorted(scorer.match.exact), list(scorer.match.stems), scorer.match.ordinary), *map(float, theta))


def toxicity(text: Column | str, scorer: ToxicityScorer) -> Column:
    """The toxicity score of a text, 0 to 1; null and empty texts get the score of a text without any term."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.score).astype(float)

    return score(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity score, learned from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents")
    scorer = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity("text", scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    return docs.where(toxicity("text", fit_toxicity(docs, labels)) < threshold)
