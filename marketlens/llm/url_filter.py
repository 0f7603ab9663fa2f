"""Allow or block web addresses: by rules first, else by the words in the address.

Host names run words together (``bestcasinobonus``).  Each name is split by a
unigram Viterbi search: of all ways to cut it, the one whose words are most
likely together.  How often a word occurs is counted over the paths of all
addresses and over host names that use separators.  A multinomial naive Bayes
model, trained on labelled addresses that went through the same split, then
scores the words of host and path.

Only distinct host names are split, and only their own parts meet the word
counts, in a join, so neither table has to fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Invented addresses with their label, 1 for unwanted: gambling, adult content,
#: pills, loans, advertising servers and link farms against ordinary sites.
LABELLED = [
    ("http://www.online-casino.test/slots/bonus", 1), ("http://casino-jackpot.test/win/money", 1),
    ("http://live-poker.test/free/chips", 1), ("http://www.poker-bets.test/odds", 1),
    ("http://sports-betting.test/bets/live", 1), ("http://lucky-slots.test/casino", 1),
    ("http://adult-videos.test/sex/free", 1), ("http://www.sex-cams.test/adult", 1),
    ("http://porn-tube.test/xxx", 1), ("http://xxx-adult.test/porn", 1),
    ("http://cheap-pills.test/viagra", 1), ("http://buy-viagra.test/cheap/pills", 1),
    ("http://diet-pills.test/buy/cheap", 1), ("http://payday-loans.test/cash/fast", 1),
    ("http://fast-cash.test/loans/credit", 1), ("http://ads-server.test/click/banner", 1),
    ("http://click-track.test/ads/popup", 1), ("http://tracker-ads.test/pixel", 1),
    ("http://spam-links.test/backlinks", 1), ("http://link-farm.test/spam/seo", 1),
    ("http://replica-watches.test/cheap", 1), ("http://free-casino.test/bets/win", 1),
    ("http://www.city-news.test/politics/local", 0), ("http://daily-news.test/world/weather", 0),
    ("http://garden-club.test/plants/roses", 0), ("http://www.public-library.test/books/history", 0),
    ("http://science-review.test/articles/physics", 0), ("http://open-university.test/courses/free", 0),
    ("http://cook-book.test/recipes/bread", 0), ("http://www.travel-guide.test/city/museum", 0),
    ("http://music-school.test/lessons/piano", 0), ("http://family-health.test/advice/children", 0),
    ("http://code-notes.test/python/tutorial", 0), ("http://football-club.test/team/players", 0),
    ("http://history-museum.test/collection/art", 0), ("http://www.town-council.test/services/parks", 0),
    ("http://book-shop.test/novels/new", 0), ("http://organic-farm.test/vegetables/milk", 0),
    ("http://bird-watching.test/photos/nature", 0), ("http://film-review.test/cinema/drama", 0),
    ("http://math-forum.test/questions/algebra", 0), ("http://www.credit-union.test/accounts/savings", 0),
    ("http://bike-repair.test/how/to/wheel", 0), ("http://weather-station.test/forecast/rain", 0),
]

#: Labelled rows that the classifier learns from; of a larger table it takes the first by hash.
MOST_LABELLED = 100_000
#: A host name between dots has at most this many characters; longer text is no name and stays whole.
NAME_CHARS = 63
#: Copies of each host's words that addresses of a very frequent host are dealt over.
HOST_COPIES = 16


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path (up to ``?`` or ``#``); empty where missing."""
    upper, pattern = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null where none fits.

    A rule is ``(verdict, host/path)``.  It fits its host and all subdomains
    where the path starts with its own.  Of rules equally long, the first in
    text order counts.
    """
    rule = verdict = F.lit(None).cast("string")
    for decides, text in sorted(rules, key=lambda r: (len(r[1]), [-ord(c) for c in r[1]])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decides)).otherwise(verdict)
    return rule, verdict


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def word_counts(addresses: DataFrame) -> DataFrame:
    """``word, n``: words between separators, in all paths and in host names with a hyphen."""
    joined = F.array_join(F.regexp_extract_all("host", F.lit(r"[^.-]+(-[^.-]+)+"), F.lit(0)), "-")
    return (addresses.select(F.explode(F.concat(_words(joined), _words(F.col("path")))).alias("word"))
            .where(F.length("word").between(2, NAME_CHARS)).groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def most_likely_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest cut of ``name`` into words; an unknown word is ten times less likely with each letter."""
    best, back = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(end):
            seen = counts.get(name[start:end])
            cost = math.log10(seen) if seen else 1.0 - (end - start)
            if best[start] + cost - math.log10(total) > best[end]:
                best[end], back[end] = best[start] + cost - math.log10(total), start
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def host_words(hosts: DataFrame, counts: DataFrame) -> DataFrame:
    """``host, words``: each distinct host's names, split into words."""
    total = max(10, counts.agg(F.sum("n")).first()[0] or 0)
    runs = hosts.distinct().select("host", F.explode(_words(F.col("host"))).alias("name"))
    length = F.length("name")
    parts = F.flatten(F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.transform(
        F.sequence(F.lit(2), length - i + 1), lambda n: F.col("name").substr(i, n))))
    names = runs.select("name").distinct()
    known = (names.where(length.between(2, NAME_CHARS)).select("name", F.explode(F.array_distinct(parts)).alias("word"))
             .join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known")))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([[x] if len(x) > NAME_CHARS else
                          most_likely_words(x, {k["word"]: k["n"] for k in ks} if ks is not None else {}, total)
                          for x, ks in zip(name, known)])

    cut = names.join(known, "name", "left").select("name", split("name", "known").alias("words"))
    return runs.join(cut, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))


def learn_weights(examples: pd.DataFrame) -> tuple[float, dict[str, float]]:
    """Multinomial naive Bayes with add-one smoothing: the classes' log odds, and each word's."""
    sums: tuple[dict[str, int], dict[str, int]] = ({}, {})
    for words, blocked in zip(examples["words"], examples["blocked"]):
        for word in words:
            sums[int(blocked)][word] = sums[int(blocked)].get(word, 0) + 1
    vocabulary = sums[0].keys() | sums[1].keys()
    size = [sum(s.values()) + len(vocabulary) for s in sums]
    rows = [1 + sum(int(b) == k for b in examples["blocked"]) for k in (0, 1)]
    weights = {w: math.log((sums[1].get(w, 0) + 1) / size[1]) - math.log((sums[0].get(w, 0) + 1) / size[0]) for w in vocabulary}
    return math.log(rows[1] / rows[0]), weights


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), labelled: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row of ``pages`` (``page_id``, ``url``).

    ``rule`` is the longest rule that fits, if any, and decides.  All other
    addresses are blocked where ``score``, the log odds of being unwanted, is
    above 0.  Words that no labelled address has say nothing.  ``labelled`` has
    ``url`` and ``blocked`` (0 or 1); by default it is ``LABELLED``.  A null
    address, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows stay; other columns are ignored.
    """
    if labelled is None:
        labelled = pages.sparkSession.createDataFrame(LABELLED, "url string, blocked int")
    labelled = labelled.where("blocked in (0, 1)").orderBy(F.xxhash64("url"), "url", "blocked").limit(MOST_LABELLED)
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    examples = labelled.select("blocked", host.alias("host"), path.alias("path"))
    both = rows.select("host", "path").unionAll(examples.select("host", "path"))
    hosts = host_words(both.select("host"), word_counts(both)).checkpoint()

    words = F.concat(F.coalesce("words", F.array().cast("array<string>")), _words(F.col("path")))
    prior, weights = learn_weights(examples.join(hosts, "host", "left").select("blocked", words.alias("words")).toPandas())
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def log_odds(words: pd.Series) -> pd.Series:
        weight = shared.value
        return pd.Series([prior + sum(weight.get(w, 0.0) for w in ws) for ws in words], dtype=float)

    copies = hosts.select("host", "words", F.explode(F.sequence(F.lit(0), F.lit(HOST_COPIES - 1))).alias("copy"))
    dealt = rows.withColumn("copy", F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_COPIES)).cast("int"))
    scored = dealt.join(copies, ["host", "copy"], "left").select("page_id", "host", "path", log_odds(words).alias("score"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    guess = F.when(F.col("score") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, guess).alias("verdict"), "score")
