"""Location spelling variants against a plain-Python computation over the same
rows."""

import os
import unicodedata
from collections import defaultdict

from marketlens.operators.quality import location_variants
from marketlens.plans import tables as TB
from tests.fixtures import orders_df


def _brute(locations):
    spellings, rows = defaultdict(set), defaultdict(int)
    for loc in locations:
        if loc is None:
            continue
        norm = unicodedata.normalize("NFC", loc).strip().lower()
        spellings[norm].add(loc)
        rows[norm] += 1
    return {(n, len(s), rows[n]) for n, s in spellings.items() if len(s) >= 2}


def test_matches_python_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        orders = TB.purchases(spark, os.path.join(data_root, folder))
        want = _brute(r.location for r in orders.select("location").collect())
        got = {tuple(r) for r in location_variants(orders).collect()}
        assert got == want and got


def test_unicode_rules(spark):
    nfd = unicodedata.normalize("NFD", "Gümüşsu")
    rows = [dict(location=x) for x in ["Gümüşsu", nfd, "Gümüşsu ", "GÜMÜŞSU", "Işık", "ışık", "İzmir", "izmir", None, None]]
    got = {tuple(r) for r in location_variants(orders_df(spark, rows)).collect()}
    # 'I' lowers to 'i', so 'Işık' and 'ışık' stay apart; 'İ' lowers to 'i' plus
    # a combining dot, so 'İzmir' and 'izmir' stay apart too.
    assert got == {("gümüşsu", 4, 4)}
