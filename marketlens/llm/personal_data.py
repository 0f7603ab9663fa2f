"""Find personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find what is written in full.  A skip-chain conditional random
field then labels the other tokens that could be personal data: neighbours in
the text form a chain, and equal or similar tokens anywhere in a document share
a potential, so that what is clear in one place carries over to its other
mentions.  Loopy message passing combines both.  The field learns from the
strict matches of a bounded sample of texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import seeded_sample

KINDS = ("email", "ip", "card", "phone")
#: Texts that the field learns from, at most.
SAMPLE_TEXTS = 4000
#: Probability from which a token's label counts.
CERTAIN = 0.95
ROUNDS = 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The rest of a token from the first character that makes it a candidate.
_TOKEN = re.compile(r"[0-9@]\S*")
_TRIM = ".,;:!?\"'<>[]{}="


def _luhn(digits: str) -> bool:
    double = "0246813579"
    return sum(int(d) if k % 2 == 0 else int(double[int(d)]) for k, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in ``KINDS``), start and end of all full matches, by kind and start."""
    spans = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            spans.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")):
            spans.append((1, *m.span()))
    for kind, pattern, least, most in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if m.end() - m.start() >= least else ""
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of the tokens that the field labels, without punctuation around them."""
    found, last = [], 0
    for m in _TOKEN.finditer(text):
        start, end = m.span()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = end
        start = end - len(text[start:end].lstrip(_TRIM))
        end = start + len(text[start:end].rstrip(_TRIM))
        if start < end:
            found.append((start, end))
    return found


def features(text: str, tokens: list[tuple[int, int]]) -> np.ndarray:
    """What each token looks like, and how it stands beside its neighbours; columns of 0 and 1."""
    rows = []
    for k, (a, b) in enumerate(tokens):
        token = text[a:b]
        digits = sum(c.isdigit() for c in token)
        letters = sum(c.isalpha() for c in token)
        near = [text[x:y] for j in (k - 1, k + 1) if 0 <= j < len(tokens)
                for x, y in [tokens[j]] if min(abs(x - b), abs(a - y)) <= 2]
        around = digits + sum(c.isdigit() for x in near for c in x)
        parts = token.split(".")
        rows.append((
            1, "@" in token, "@" in token and "." in token.rpartition("@")[2], letters > 0, letters > digits,
            len(parts) == 4, len(parts) == 4 and all(x.isdigit() and len(x) <= 3 for x in parts),
            digits < 3, 3 <= digits <= 7, 8 <= digits <= 12, 13 <= digits <= 19, digits > 19,
            not letters and 9 <= around <= 15, not letters and around < 7,
            token[0] == "+", token[0] == "(" or token[-1] == ")", "-" in token and not letters, bool(near),
        ))
    return np.array(rows, float).reshape(len(tokens), -1)


def labels_of(tokens: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> np.ndarray:
    """1 + kind of the strict match that a token overlaps, else 0."""
    label = np.zeros(len(tokens), int)
    for kind, start, end in spans:
        for k, (a, b) in enumerate(tokens):
            if a < end and start < b:
                label[k] = 1 + kind
    return label


def edges(text: str, tokens: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain edges between neighbours, and skip edges between mentions of the same thing.

    Each mention is tied to the mention before it, so a token repeated n times
    has n - 1 skip edges.  Tokens with the same letters and digits, or the same
    last seven digits, are the same thing.
    """
    chain = [(k - 1, k) for k in range(1, len(tokens)) if tokens[k][0] - tokens[k - 1][1] <= 2]
    skip, seen = [], {}
    for k, (a, b) in enumerate(tokens):
        plain = re.sub(r"[^0-9a-z@]", "", text[a:b].lower())
        digits = re.sub(r"[^0-9]", "", plain)
        for name in {plain, digits[-7:]} if len(digits) >= 7 else {plain} if len(plain) >= 4 else ():
            if name in seen and (seen[name], k) not in skip[-2:]:
                skip.append((seen[name], k))
            seen[name] = k
    return chain, skip


def marginals(unary: np.ndarray, chain: list[tuple[int, int]], skip: list[tuple[int, int]], step: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Label probabilities by loopy belief propagation; exact where the edges form no loop."""
    pairs = np.array(chain + skip, int).reshape(-1, 2)
    belief = unary - unary.max(1, keepdims=True)
    if len(pairs):
        potential = np.concatenate([np.repeat(step[None], len(chain), 0), np.repeat(same[None], len(skip), 0)])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(pairs))
        message = np.zeros((len(source), unary.shape[1]))
        for _ in range(ROUNDS):
            belief = unary.copy()
            np.add.at(belief, target, message)
            sent = np.logaddexp.reduce(potential + (belief[source] - message[back])[:, :, None], axis=1)
            message = 0.5 * message + 0.5 * (sent - sent.max(1, keepdims=True))
        belief = unary.copy()
        np.add.at(belief, target, message)
    odds = np.exp(belief - belief.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def learn_field(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> dict[str, np.ndarray]:
    """Weights of the field's potentials, from the strict matches of a seeded sample of texts with digits.

    Token weights are fitted by gradient steps on the labels' likelihood; the
    potentials of both kinds of edges are the log odds with which two tied
    tokens share their labels.
    """

    def observe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                tokens = candidates(text)
                label = labels_of(tokens, strict_spans(text))
                ties = edges(text, tokens)
                rows.append((features(text, tokens).astype(np.int8).tobytes(), label.astype(np.int8).tobytes(),
                             *(np.array([label[list(p)] for p in x], np.int8).tobytes() for x in ties)))
            yield pd.DataFrame(rows, columns=["x", "y", "chain", "skip"])

    chosen = seeded_sample(docs.select("doc_id", "text").where(F.col("text").rlike("[0-9@]")), 23, sample, docs.count())
    rows = chosen.mapInPandas(observe, "x binary, y binary, chain binary, skip binary").toPandas()
    n_labels, width = len(KINDS) + 1, features("0", [(0, 1)]).shape[1]
    x = np.frombuffer(b"".join(map(bytes, rows["x"])), np.int8).reshape(-1, width).astype(float)
    y = np.eye(n_labels)[np.frombuffer(b"".join(map(bytes, rows["y"])), np.int8)]
    weights = np.zeros((width, n_labels))
    for _ in range(400 if len(x) else 0):
        guess = np.exp(x @ weights)
        weights += 1.0 * (x.T @ (y - guess / guess.sum(1, keepdims=True)) / len(x) - 1e-4 * weights)

    def ties(name: str) -> np.ndarray:
        pairs = np.frombuffer(b"".join(map(bytes, rows[name])), np.int8).reshape(-1, 2)
        counts = np.eye(n_labels) + 0.1
        np.add.at(counts, (pairs[:, 0], pairs[:, 1]), 1)
        counts = counts + counts.T
        share = counts.sum(1) / counts.sum()
        return np.log(counts / counts.sum() / np.outer(share, share))

    return {"weights": weights, "step": ties("chain"), "same": ties("skip")}


def further_spans(text: str, strict: list[tuple[int, int, int]], field: dict[str, np.ndarray]) -> list[tuple[int, int, int]]:
    """Spans that only the field finds: certain tokens outside all strict matches, neighbours of a kind joined."""
    tokens = candidates(text)
    known = labels_of(tokens, strict) if tokens else np.empty(0, int)
    if not len(tokens) or known.all():
        return []
    unary = features(text, tokens) @ field["weights"]
    unary[known > 0] = -20.0
    unary[known > 0, known[known > 0]] = 20.0
    chain, skip = edges(text, tokens)
    share = marginals(unary, chain, skip, field["step"], field["same"])
    found: list[tuple[int, int, int]] = []
    for k in np.flatnonzero((known == 0) & (share[:, 1:].max(1) >= CERTAIN)):
        kind, (start, end) = int(share[k, 1:].argmax()), tokens[k]
        if found and found[-1][0] == kind and start - found[-1][2] <= 1:
            found[-1] = (kind, found[-1][1], end)
        else:
            found.append((kind, start, end))
    return found


def personal_data(docs: DataFrame, field: dict[str, np.ndarray] | None = None) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, strict, spans`` for every row (``doc_id, text``).

    The counts and ``strict`` are those of the patterns; ``spans`` adds what the
    field finds.  Both texts list ``kind:start:end``, by kind and start, with
    ends exclusive and places counted in code points.  Null texts are empty.
    """
    field = learn_field(docs) if field is None else field

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                strict = strict_spans(text or "")
                more = further_spans(text or "", strict, field)
                rows.append((*(sum(s[0] == k for s in strict) for k in range(len(KINDS))), listed(strict), listed(sorted(strict + more))))
            found = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "strict", "spans"])
            yield pd.concat([frame[["doc_id"]].reset_index(drop=True), found], axis=1)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, strict string, spans string"
    return docs.select("doc_id", "text").mapInPandas(find, schema)
