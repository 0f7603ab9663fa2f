"""Each operator against brute force on small made-up rows, odd rows included.

All texts, addresses and numbers here are invented for the tests.
"""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_copies, language_model, main_text, mixing, near_copies, packing, personal_data, queries, toxicity, vector_search
from marketlens.llm.text import word_count

SCHEMA = "doc_id long, text string, source string, hash string"


def docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, empty):
    texts = ["a", "b", "a", None, "", "a ", "x" * 100_000, "x" * 100_000]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(docs(spark, texts)).collect()}
    assert got == {0: (2, 2, False), 1: (1, 1, True), 2: (2, 2, True), 3: (4, 2, False), 4: (4, 2, True),
                   5: (5, 1, True), 6: (7, 2, False), 7: (7, 2, True)}
    assert exact_copies.exact_copies(empty).count() == 0


def test_near_copies_find_all_similar_texts(spark, empty):
    rng = random.Random(5)
    texts = [None, "", "one two", "one two"]
    for _ in range(12):
        words = prose(rng, 300).split()
        texts.append(" ".join(words))
        for edits in (2, 5, 30):
            copy = list(words)
            for k in rng.sample(range(300), edits):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    groups = {r.doc_id: r.group_id for r in near_copies.near_copies(docs(spark, texts)).collect()}
    assert len(groups) == len(texts) and groups[0] == groups[1] == 0 and groups[2] == groups[3] == 2
    for first in range(4, len(texts), 4):
        assert groups[first] == groups[first + 1] == groups[first + 2] == first
        assert groups[first + 3] == first + 3  # thirty edits leave too little in common
    assert near_copies.near_copies(empty).count() == 0


def test_near_copies_follow_long_chains_of_edits(spark, monkeypatch):
    rng = random.Random(14)
    versions = []
    for _ in range(3):
        words = prose(rng, 300).split()
        for _ in range(80):
            versions.append(" ".join(words))
            for k in rng.sample(range(300), 5):
                words[k] = prose(rng, 1)
    for shingles in (near_copies.BLOCK_SHINGLES, 3000):  # in one block, and in many
        monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", shingles)
        groups = {r.doc_id: r.group_id for r in near_copies.near_copies(docs(spark, versions)).collect()}
        assert groups == {i: i // 80 * 80 for i in range(240)}


@pytest.mark.parametrize("broadcast", [0, 100])
def test_mix_comes_near_its_targets(spark, empty, monkeypatch, broadcast):
    monkeypatch.setattr(mixing, "BROADCAST_SOURCES", broadcast)
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(df, word_count(F.col("text"))).toPandas()
    total = got["size"].sum()
    sizes = got.fillna({"source": "~"}).groupby("source")["size"].sum()
    weight, target = dict(zip(["a", "b", "c", "~"], [5, 2, 1, 5])), {}
    while len(target) < 4:  # water-filling, written out
        free = [s for s in weight if s not in target]
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = [s for s in free if level * weight[s] >= 3 * sizes[s]]
        target |= {s: 3.0 * sizes[s] for s in over} if over else {s: level * weight[s] for s in free}
    for source, part in got.fillna({"source": "~"}).groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(target[source])
        assert abs((part["copies"] * part["size"]).sum() - target[source]) <= 20
    assert got["copies"].max() <= 3
    assert mixing.mix_sources(empty, word_count(F.col("text"))).count() == 0


def test_packing_is_a_round_trip(spark, empty):
    rng = random.Random(9)
    texts = [None, "", " \n", *(prose(rng, rng.randint(1, 300)) + "\n " for _ in range(60))]
    got = packing.sequences(docs(spark, texts), permitted=(32, 64, 128)).collect()
    pieces = defaultdict(int)
    for r in got:
        words = [len(t.split()) for t in r.texts]
        assert sum(words) == r.n_words <= r.sequence_length and r.sequence_length in (32, 64, 128)
        for doc_id, n in zip(r.doc_ids, words):
            pieces[doc_id] += n
    assert pieces == {i: len(t.split()) for i, t in enumerate(texts) if (t or "").split()}
    assert packing.sequences(empty).count() == 0


def test_packing_chooses_among_lengths():
    rng = random.Random(10)
    for draw in (lambda: rng.randint(1, 900), lambda: int(2 ** rng.uniform(0, 12))):
        lengths = [draw() for _ in range(3000)]
        bins, starts, final = packing.best_fit(lengths, packing.LENGTHS)
        spans = defaultdict(list)
        for k, start, length in zip(bins, starts, lengths):
            spans[k].append((start, length))
        for k, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert final[k] == min(c for c in packing.LENGTHS if c >= at)
        # A choice of lengths costs less than the longest one alone, shrunk at the end or not.
        longest = packing.best_fit(lengths, packing.LENGTHS[-1:])[0]
        used = Counter()
        for k, length in zip(longest, lengths):
            used[k] += length
        alone = sum(packing.sequence_cost(min(c for c in packing.LENGTHS if c >= n)) for n in used.values())
        assert sum(map(packing.sequence_cost, final)) < 0.98 * alone


def test_packing_is_near_the_best_of_all_ways():
    def best(lengths, bins=()):
        if not lengths:
            return sum(packing.sequence_cost(min(c for c in packing.LENGTHS if c >= b)) for b in bins)
        first, rest = lengths[0], lengths[1:]
        ways = [best(rest, (*bins, first))]
        ways += [best(rest, (*bins[:k], b + first, *bins[k + 1:])) for k, b in enumerate(bins) if b + first <= packing.LENGTHS[-1]]
        return min(ways)

    rng, excess = random.Random(11), []
    for _ in range(40):
        lengths = [int(2 ** rng.uniform(5, 12)) for _ in range(7)]
        cost = sum(map(packing.sequence_cost, packing.best_fit(lengths, packing.LENGTHS)[2]))
        excess.append(cost / best(lengths))
    assert min(excess) >= 1 - 1e-9 and np.mean(excess) < 1.05 and max(excess) < 1.3


def test_packing_in_several_groups_keeps_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    df = docs(spark, [f"w{i} " * (i % 7) for i in range(100)])
    rows = packing.sequences(df.unionAll(df)).collect()
    assert Counter(t for r in rows for t in r.texts) == Counter({f"w{i} " * (i % 7): 2 for i in range(100) if i % 7})


def test_sequences_tell_the_place_of_every_piece(spark, tmp_path):
    docs(spark, [None, "a b", "w " * 5000, "c"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = packing.sequences(spark.read.parquet(f"{tmp_path}/documents.parquet")).collect()
    places = sorted((d, p, len(t.split()), r.sequence_length, s) for r in rows for d, p, t, s in zip(r.doc_ids, r.pieces, r.texts, r.starts))
    assert [x[:3] for x in places] == [(1, 0, 2), (2, 0, 4096), (2, 1, 904), (3, 0, 1)]
    packed = queries.packed_documents(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.piece, r.length, r.sequence_length, r.start) for r in packed) == places


def test_language_model_counts_exactly(spark):
    texts = ["the cat sat", "THE cat ran", None, "the the\tdog", ""]
    df = docs(spark, texts)
    got = {r.doc_id: r for r in language_model.score_texts(df, df.where("doc_id <> 3")).collect()}
    tokens = [(t or "").lower().split() + ["END"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i != 3 for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in t))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(w in counts for w in t), n)
        assert got[i].score < 0


def test_language_model_scores_rare_words_by_their_counts(spark, monkeypatch):
    rng = random.Random(16)
    df = docs(spark, [" ".join(rng.choices("abcdefghijklmnop", range(1, 17), k=30)) + " unseen" * (i % 2) for i in range(40)])

    def scores(filter_bits):
        rows = language_model.score_texts(df, df.where("doc_id % 2 = 0"), filter_bits).orderBy("doc_id").collect()
        return [x for r in rows for x in (r.n_known, r.base_score, r.score)]

    for bits in (language_model.FILTER_BITS, 4000):  # one pass, and several
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", 200_000)
        every = scores(bits)
        monkeypatch.setattr(language_model, "FREQUENT_WORDS", 3)
        assert scores(bits) == pytest.approx(every, rel=1e-12)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(600, 8)).round(1)
    x[5] = x[9] = x[11]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(600, None), (601, [1.0, None] * 4), (602, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = df.select("vec_id", vector_search.whole_components(F.col("embedding")).alias("vector"))
    got = defaultdict(list)
    for r in vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(x * 64).astype(int)
    for q in range(0, 600, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:7]
        assert got[q] == [(i, score[i]) for i in best]
    assert len(got) == 30 and vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_quotes_inside_tags_end_with_the_tag():
    page = "<article><p title=John's>one two</p><p title='a>b' class=x>three</p><img alt=\"it's > that\"><p data-x=\"open>four</p></article>"
    assert [b[0] for b in main_text.text_blocks(page)] == ["one two", "three", "four"]


def test_main_text_leaves_the_page_furniture(spark):
    long = "word " * 40
    page = (f"<body><nav><a href=/>Home</a></nav><div class='cookie-notice'>{long}</div><article><h1>A &amp; B</h1><p>Short.<p>{long}"
            f"<script>x('</p>')</script><div id=comments><p>{long}</div></article><footer>{long}</footer>")
    df = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "<p")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(df).collect()}
    text = f"A & B\n\nShort.\n\n{long.strip()}"
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_main_text_of_articles_in_named_wrappers(spark):
    text = "word " * 40
    pages = [f"<div class='layout has-sidebar'><article><p>{text}</p></article></div>",
             f"<form><main class='social menu'><div class=has-sidebar><article><p>{text}</p></article></div></main></form>",
             f"<html><head><title>T</title><script>'<p>'</script><body><article><p>{text}</p></article>",
             f"<article><p>{text}</p></article><div id=comments><article><p>{text}</p></article></div><aside><article>{text}</article></aside>"]
    df = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.main_text(df).collect()} == dict.fromkeys(range(4), text.strip())


def test_personal_data_keeps_strict_matches_and_follows_mentions(spark):
    text = "é Call +1 (216) 555-4155 today, or 216 555-4155. Mail a.b@example.com, host 10.2.3.4, card 4539578763621486"
    other = [f"Ring +1 ({k}) 555-{k}9 or write k{k}@example.org from 10.0.{k % 200}.7 with version {k}.0 and item {k}" for k in range(200, 400)]
    rows = {r.doc_id: r for r in personal_data.personal_data(docs(spark, [text, None, "", *other])).collect()}
    assert (rows[0].n_email, rows[0].n_ip, rows[0].n_card, rows[0].n_phone) == (1, 1, 1, 1)
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in rows[0].strict.split(","))] == [
        "a.b@example.com", "10.2.3.4", "4539578763621486", "+1 (216) 555-4155"]
    assert set(rows[0].strict.split(",")) <= set(rows[0].spans.split(",")) and rows[1].spans == rows[2].spans == ""


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(11)
    toxic = [i % 4 == 0 for i in range(800)]
    texts = [prose(rng, 60) + (" you zonkhead zonkish fool" if t else "") + " " + prose(rng, 20) for t in toxic]
    df = docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 600] + [(700, None)], "doc_id long, toxic int")
    scores = [r.s for r in df.orderBy("doc_id").select(toxicity.toxicity(df, toxicity.learn_examples(df, labels))["score"].alias("s")).collect()]
    assert all((s >= toxicity.TOXIC_SCORE) == t for s, t in zip(scores[600:800], toxic[600:]))
    assert all(0 <= s < toxicity.TOXIC_SCORE for s in scores[800:])


def test_block_max_search_is_exact():
    rng = random.Random(12)
    terms = {f"t{k}": 1.0 + k % 3 for k in range(30)}
    examples = [(i, i % 2, {f"t{rng.randrange(30)}": rng.randint(1, 3) for _ in range(4)}) for i in range(300)]
    index = toxicity.ExampleIndex(terms, examples, 0.5)
    dense = np.zeros((300, 30))
    place = {doc_id: k for k, doc_id in enumerate(index.ids)}
    for doc_id, _, counts in examples:
        term, weight = index.vector(counts)
        dense[place[doc_id], term] = weight
    for _, _, counts in examples[:50]:
        term, weight = index.vector(counts)
        cosine, _ = index.nearest(term, weight, 10)
        assert cosine == pytest.approx(np.sort(dense[:, term] @ weight)[::-1][:10])
