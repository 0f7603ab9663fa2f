"""Score texts for toxicity by their nearest labelled examples.

A bounded, seeded sample of labelled documents becomes an inverted index of
TF-IDF vectors.  Its posting lists are cut into blocks of examples that keep
their greatest weight, so a search skips every block that cannot reach the k
best cosines found so far and is still exact.  Neighbours vote with their
similarity; the votes, corrected for the sample's class shares and drawn
towards the base rate, are the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import seeded_sample

#: Labelled documents of each class in the index, at most.
EXAMPLES_PER_CLASS = 3000
#: Standard errors by which a term's share must differ between the classes to be part of the vectors.
TERM_Z = 5.0
NEIGHBOURS = 10
#: Score from which a text counts as toxic.
TOXIC_SCORE = 0.3
#: Weight of the base rate among the votes.
BASE_WEIGHT = 0.2
#: Examples in a block of the index.
BLOCK = 64

_WORDS = re.compile(r"\w+")


def word_terms(word: str) -> tuple[str, ...]:
    """A word and its beginnings, so that inflected and compound forms meet."""
    return (word, *(f"{word[:n]}~" for n in (4, 5) if len(word) >= n))


def term_counts(text: str | None) -> Counter:
    counts: Counter = Counter()
    for word, n in Counter(_WORDS.findall((text or "").lower())).items():
        for term in word_terms(word):
            counts[term] += n
    return counts


class ExampleIndex:
    """Block-max inverted index over the examples' unit vectors."""

    def __init__(self, idf: dict[str, float], examples: list[tuple[int, int, dict[str, int]]], base_rate: float):
        self.terms = {t: k for k, t in enumerate(idf)}
        self.idf = np.array(list(idf.values()))
        vectors = [(doc_id, label, *self.vector(counts)) for doc_id, label, counts in examples]
        # Similar examples share blocks, which keeps the blocks' bounds low.
        vectors.sort(key=lambda v: (int(v[2][np.argmax(v[3])]) if len(v[2]) else -1, v[0]))
        self.ids = [v[0] for v in vectors]
        self.labels = np.array([v[1] for v in vectors], float)
        self.n_blocks = -(-len(vectors) // BLOCK)
        term = np.concatenate([v[2] for v in vectors] or [np.empty(0, int)]).astype(int)
        weight = np.concatenate([v[3] for v in vectors] or [np.empty(0)])
        example = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        order = np.lexsort((example, term))
        self.example, self.weight = example[order], weight[order]
        # Postings of term t in block b: from starts[t, b] to starts[t, b + 1].
        cell = term[order] * (self.n_blocks + 1) + self.example // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(idf) * (self.n_blocks + 1) + 1))
        self.block_max = np.zeros((len(idf), self.n_blocks))
        np.maximum.at(self.block_max, (term[order], self.example // BLOCK), self.weight)
        # Votes count as if the sample had the corpus's class shares.
        toxic = self.labels.mean() if len(vectors) else 0.0
        self.base_rate = base_rate
        self.vote = np.where(self.labels > 0, base_rate / max(toxic, 1e-9), (1 - base_rate) / max(1 - toxic, 1e-9))
        blank = np.array([not len(v[2]) for v in vectors], bool)
        self.blank_score = float((self.vote[blank] @ self.labels[blank] + base_rate) / (self.vote[blank].sum() + 1))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights, of length 1."""
        found = sorted((self.terms[t], n) for t, n in counts.items() if t in self.terms)
        term = np.array([t for t, _ in found], int)
        weight = (1 + np.log([n for _, n in found])) * self.idf[term] if found else np.empty(0)
        return term, weight / np.linalg.norm(weight) if found else weight

    def nearest(self, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k greatest cosines above 0 and their examples, ties to the earlier example."""
        bound = weight @ self.block_max[term]
        best, at = np.empty(0), np.empty(0, int)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] <= 0 or len(best) == k and bound[b] < best[-1]:
                break
            cosine = np.zeros(BLOCK)
            for cell, w in zip(term * (self.n_blocks + 1) + b, weight):
                i, j = self.starts[cell], self.starts[cell + 1]
                if i < j:
                    cosine[self.example[i:j] - b * BLOCK] += w * self.weight[i:j]
            found = np.flatnonzero(cosine)
            best, at = np.concatenate([best, cosine[found]]), np.concatenate([at, found + b * BLOCK])
            top = np.lexsort((at, -best))[:k]
            best, at = best[top], at[top]
        return best, at

    def score(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[float, list[int]]:
        """The share of toxic votes, and the examples that voted."""
        term, weight = self.vector(counts)
        if not len(term):
            return self.blank_score, []
        cosine, at = self.nearest(term, weight, k)
        votes = cosine**2 * self.vote[at]
        toxic = votes @ self.labels[at] + BASE_WEIGHT * self.base_rate
        return float(toxic / (votes.sum() + BASE_WEIGHT)), [self.ids[i] for i in at]


def learn_examples(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> ExampleIndex:
    """Index a seeded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are ignored).
    At most ``per_class`` documents of each class are read; the base rate comes
    from all labels.  Without labels every text scores 0.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    n_labels, n_marked = labels.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base_rate = n_marked / max(1, n_labels)
    sample = (seeded_sample(labels.where("toxic = 1"), 29, per_class, n_marked)
              .unionByName(seeded_sample(labels.where("toxic = 0"), 29, per_class, n_labels - n_marked)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "counts": [dict(term_counts(x)) for x in batch["text"]]})

    counted = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
               .mapInPandas(count, "doc_id long, toxic int, counts map<string,int>").checkpoint())
    n, n_toxic = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return ExampleIndex({}, [], base_rate)
    share = F.col("n") / n
    gap = F.col("n_toxic") / n_toxic - (F.col("n") - F.col("n_toxic")) / (n - n_toxic)
    z = F.abs(gap) / F.sqrt(share * (1 - share) * (1 / n_toxic + 1 / (n - n_toxic)))
    terms = (counted.select("toxic", F.explode(F.map_keys("counts")).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic"))
             .where((share < 1) & (z >= TERM_Z)).orderBy("term").collect())
    idf = {r["term"]: float(np.log((1 + n) / r["n"])) for r in terms}

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(counts=[{t: c for t, c in dict(x).items() if t in idf} for x in batch["counts"]])

    examples = counted.mapInPandas(choose, counted.schema).orderBy("doc_id").collect()
    return ExampleIndex(idf, [(r["doc_id"], r["toxic"], r["counts"]) for r in examples], base_rate)


def toxicity(docs: DataFrame, index: ExampleIndex) -> Column:
    """``score, evidence`` of the column ``text`` of ``docs``, as one struct.

    ``score`` is the estimated probability that the whole text is toxic;
    ``evidence`` lists the ids of the examples that voted, nearest first.  Null
    and empty texts, like all texts without a known term, get the share of
    toxic ones among examples without one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(index))

    @F.pandas_udf("score double, evidence array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = object.__new__(ExampleIndex)
        vars(known).update(shared.value)
        terms_of: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            rows = []
            for text in texts:
                if len(terms_of) > 500_000:
                    terms_of.clear()
                counts: dict[str, int] = {}
                for word, n in Counter(_WORDS.findall((text or "").lower())).items():
                    terms = terms_of.get(word)
                    if terms is None:
                        terms = terms_of[word] = tuple(t for t in word_terms(word) if t in known.terms)
                    for t in terms:
                        counts[t] = counts.get(t, 0) + n
                rows.append(known.score(counts))
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    return score("text")
