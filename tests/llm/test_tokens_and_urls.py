"""URL verdicts, token alignment and hard negatives against brute force, odd rows included.

All texts, addresses and vectors here are invented for the tests.
"""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import hard_negatives, token_alignment, url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def verdicts(spark, urls, **options):
    pages = spark.createDataFrame([(i, u, "other", "other") for i, u in enumerate(urls)], "page_id long, url string, host string, words string")
    rows = url_filter.judge_urls(pages, RULES, **options).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(urls)))
    return {r.page_id: r for r in rows}


def test_rules_fit_hosts_subdomains_and_path_starts(spark):
    got = verdicts(spark, [
        "http://Example.COM/en/x?q=/de/", "http://a.b.example.com/en/1", "https://www.example.com/en/", "https://x.www.example.com/en/2",
        "http://badexample.com/en/", "http://example.com", "http://news.net/es/1#a", "http://news.net/ES/1", None, "", "no address"])
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(11)] == [
        ("example.com", "/en/x", "example.com/en/"), ("a.b.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/", "www.example.com/en/"), ("x.www.example.com", "/en/2", "www.example.com/en/"),
        ("badexample.com", "/en/", "com/"), ("example.com", "", None), ("news.net", "/es/1", "net/es/"), ("news.net", "/ES/1", None),
        ("", "", None), ("", "", None), ("", "", None)]
    assert [got[i].verdict for i in range(11)] == ["block", "block", "allow", "allow", "allow", "allow", "block"] + ["allow"] * 4


def test_words_of_run_together_hosts_decide(spark):
    unwanted = ["http://bestcasinojackpot.org/", "http://www.freepornvideos.org/x", "https://viagrapillsonline.net/a"]
    wanted = ["http://citygardenclub.org/", "http://www.sciencenews.org/physics", f"http://{'q' * 5000}.org/{'/z' * 5000}", "http://müsik.example/ß"]
    slugs = ["http://a.org/best-casino/jackpot-free/online", "http://a.org/city-garden-club/science-news", "http://a.org/the-best-videos-online"] * 40
    got = verdicts(spark, unwanted + wanted + slugs + unwanted)
    assert [got[i].verdict for i in range(7)] == ["block"] * 3 + ["allow"] * 4
    assert got[7 + len(slugs)].verdict == "block"
    own = spark.createDataFrame([("http://citygarden.org/", 1), ("http://casino.org/", 0), ("http://poker.org/", None)], "url string, blocked int")
    assert [verdicts(spark, wanted[:1] + slugs, labelled=own)[0].verdict] == ["block"]


def test_name_split_is_the_likeliest_of_all():
    rng = np.random.default_rng(3)

    def cuts(name):
        for k in range(1, len(name) + 1):
            for rest in cuts(name[k:]) if k < len(name) else [[]]:
                yield [name[:k], *rest]

    def likelihood(words, counts, total):
        return sum((np.log10(counts[w]) if w in counts else 1 - len(w)) - np.log10(total) for w in words)

    for _ in range(200):
        name = "".join(rng.choice(list("abc"), rng.integers(1, 9)))
        counts = {"".join(rng.choice(list("abc"), rng.integers(1, 5))): int(rng.integers(1, 500)) for _ in range(8)}
        total = 10 + sum(counts.values())
        words = url_filter.most_likely_words(name, counts, total)
        assert "".join(words) == name
        assert likelihood(words, counts, total) == pytest.approx(max(likelihood(c, counts, total) for c in cuts(name)))


def test_urls_of_an_empty_table(spark):
    assert verdicts(spark, []) == {}


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_perfect_hash_gives_every_key_its_own_place():
    for n in (0, 1, 2, 7, 5000):
        keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
        index = token_alignment.PerfectHash(keys)
        if n:
            assert sorted(index.place(keys)) == list(range(len(keys))) and (index.keys[index.place(keys)] == keys).all()


def test_token_alignment(spark, tokenizers, monkeypatch):
    texts = ["the house", "The cat sat on the mat. The cat sat.", "Straße, naïve café 漢字 🙂", "a  b\n\n c\t", "<|endoftext|> and <s> </s>",
             None, "", " ", "ﬁne ½ ™", "x" * 20_000, "word " * 20_000, "The cat sat on the mat. The cat sat.", "low▁line", "123456 7,8", "a" + " " * 200_000 + "b"]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, groups string").repartition(5)
    monkeypatch.setattr(token_alignment, "TREE_FAN", 2)
    got = {r.doc_id: r for r in token_alignment.align_tokens(docs, *tokenizers).collect()}
    assert len(got) == len(texts)

    pair, first = token_alignment.Pair(*tokenizers), Tokenizer.from_file(tokenizers[0])
    first.encode_special_tokens = True
    links, expected = Counter(), {}
    for i, text in enumerate(texts):
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if b"".join(pair.a_bytes[k] for k in a) != whole or b"".join(pair.b_bytes[k] for k in b) != whole:
            a = b = []
        ends_a, ends_b, at = {}, {}, 0
        for n, k in enumerate(a):
            at += len(pair.a_bytes[k])
            ends_a[at] = n
        at = 0
        for n, k in enumerate(b):
            at += len(pair.b_bytes[k])
            ends_b[at] = n
        groups, links_here, from_a, from_b = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            to_a, to_b = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[from_a:to_a])) + "|" + ",".join(map(str, b[from_b:to_b])))
            links_here.append((a[to_a - 1], b[to_b - 1]))
            from_a, from_b = to_a, to_b
        links.update(links_here)
        expected[i] = (len(a), len(b), ";".join(groups), links_here)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    for i, (n_a, n_b, groups, here) in expected.items():
        row = got[i]
        assert (row.n_a, row.n_b, row.groups, row.n_groups, row.n_links) == (n_a, n_b, groups, len(here), len(here))
        assert (row.n_best, row.count_sum) == (sum(links[x] == most[x[1]] for x in here), sum(links[x] for x in here))
    assert got[0].n_a > 0 and got[2].n_a > 0 and got[4].n_a > 0 and got[9].n_a > 0 and got[12].n_a == got[5].n_a == 0
    assert token_alignment.align_tokens(docs.where("doc_id < 0"), *tokenizers).count() == 0


def expected_negatives(vectors, anchors):
    rows = [(i, label, v) for i, label, v in vectors if label is not None and v is not None]
    found = set()
    for i, label, v in rows:
        if i not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for positive, j, _ in [s for s in scores if s[2] == label][:5]:
            inside = [s for s in scores if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive][:3]
            found |= {(i, j, rank, s[1], -positive, -s[0]) for rank, s in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("rows,windows,parts", [(400, 256, 20_000), (900, 32, 100)])
def test_hard_negatives(spark, monkeypatch, rows, windows, parts):
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", windows)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", parts)
    monkeypatch.setattr(hard_negatives, "PART_ANCHORS", 30)
    rng = np.random.default_rng(rows)
    centres = rng.normal(size=(6, 5)) * 100
    vectors = [(i, int(i % 4), [int(x) for x in centres[rng.integers(6)] + rng.normal(size=5) * 40]) for i in range(rows)]
    vectors += [(rows + i, int(i % 3), vectors[0][2]) for i in range(rows // 3)]  # many equal vectors
    vectors += [(5000, None, [1] * 5), (5001, 1, None), (5002, 1, [0] * 5), (5010, 2, [0] * 5), (5020, 1, [3, 4]), (5021, 1, [2, 4]), (5022, 2, [2, 3])]
    table = spark.createDataFrame([(*v, 1.0, 7) for v in vectors], "vec_id long, label int, vector array<long>, norm double, cell int")
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_negatives(vectors, set(range(0, 6000, 10)))
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0


def test_score_bounds_hold_every_score():
    rng = np.random.default_rng(9)
    a, b = rng.integers(-50, 50, (40, 6)).astype(float), rng.integers(-50, 50, (60, 6)).astype(float)
    to = hard_negatives.choose_directions(b, 8)
    norms = [np.linalg.norm(x, axis=1) for x in (a, b)]
    angles = [hard_negatives._angles(x, n, to) for x, n in zip((a, b), norms)]
    low, high = hard_negatives.score_bounds(norms[0], angles[0], *hard_negatives._limits(angles[1], norms[1], np.arange(0, 60, 4)))
    score = (a @ b.T).reshape(40, 15, 4)
    assert (low <= score.min(2)).all() and (score.max(2) <= high).all()
