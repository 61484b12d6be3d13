"""Lexical search, language identification and conversation repair against plain versions, on small rows built here."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickscope.llm import conversation_repair, jobs, language_id, lexical_search
from helpers import assert_same_rows, duck

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """The contract in plain Python: every document against every item."""
    uses = {i: Counter(terms(t)) for i, t in docs}
    n_docs, n_terms = sum(map(bool, uses.values())), sum(u.total() for u in uses.values())
    holding = Counter(t for u in uses.values() for t in u)
    out = {}
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, own in uses.items():
            length = 50 + 50 * own.total() * n_docs // max(1, n_terms)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * length))
                for t in wanted if t in own
            )
            scores.append((-score, doc))
        out |= {(item, k + 1): (doc, -score) for k, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:top])}
    return out


def test_search_matches_plain_scores(spark, monkeypatch):
    draw = np.random.default_rng(5)
    words = ["Äpfel", "birne", "KIRSCHE", "x1", "東京", "feige", "nuss", "mango", "kiwi", "ананас"]
    docs = [(i, " ".join(draw.choice(words, draw.integers(1, 12)))) for i in range(60)]
    docs += [(100 + i, "mango-kiwi, Feige_nuss") for i in range(9)] + [(200, None), (201, ""), (202, "?!"), (203, "kiwi " * 300_000)]
    items = [(1, "Mango kiwi mango"), (2, "nuss\tfeige äpfel Äpfel"), (3, "nowhere"), (4, None), (1, "東京"), (None, "birne")]
    monkeypatch.setattr(lexical_search, "TILE_DOCS", 16)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    monkeypatch.setattr(lexical_search, "TILE_ITEMS", 2)
    monkeypatch.setattr(lexical_search, "PORTION_BYTES", 40)
    got = lexical_search.best_documents(
        spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, score long"), spark.createDataFrame(items, "item_id int, text string"), 12
    )
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got.collect()} == ranked(docs, items, 12)


def test_search_without_rows(spark):
    docs, items = (spark.createDataFrame([], f"{k} long, text string") for k in ("doc_id", "item_id"))
    one_doc, one_item = (spark.createDataFrame([(1, "word")], f"{k} long, text string") for k in ("doc_id", "item_id"))
    assert lexical_search.best_documents(docs, one_item).count() == lexical_search.best_documents(one_doc, items).count() == 0


def test_search_matches_reference_sql(spark, sf_small):
    assert_same_rows(jobs.search_benchmark_items(spark, sf_small), duck(sf_small), lexical_search.BEST_DOCUMENTS_SQL)


def test_languages_of_held_out_documents(spark, sf_mid):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    found = [r for r in jobs.identify_languages(spark, sf_mid).collect()]
    assert len(found) == len(known) and all(0 <= r.score <= 1 for r in found)
    held_out = [r.lang_pred == known[r.doc_id] for r in found if r.held_out]
    assert np.mean(held_out) > 0.97


def test_related_languages_and_odd_texts(spark):
    draw = np.random.default_rng(3)
    syllables = {"da": "af øj ved", "sv": "av öj vid", "it": "gli che ni", "es": "los que ñi", "xx": "qqa zzu kko"}
    texts = [(lang, "".join(draw.choice(s.split(), 30)) + str(i)) for lang, s in syllables.items() for i in range(12)]
    odd = [(None, "unlabelled"), ("da", None), ("sv", ""), ("it", "12 + 3 = ²")] + [("da", "ved ved")] * 40
    docs = spark.createDataFrame(texts + odd, "lang string, text string")
    model = language_id.fit(docs)
    assert set(model.families.classes) == {"Germanic", "Romance", "xx"}
    long = "AV ÖJ VID " * 400_000
    asked = spark.createDataFrame([(1, long), (2, "gliche ni"), (3, "losqueñi"), (4, "zzukko"), (5, None), (6, " \n9!")], "lang int, text string")
    got = asked.select("lang", language_id.language(asked, model).alias("found")).collect()
    assert {r.lang: r.found.lang for r in got} == {1: "sv", 2: "it", 3: "es", 4: "xx", 5: "und", 6: "und"}
    nothing = docs.where("false")
    assert language_id.fit(nothing) is None
    assert asked.select(language_id.language(asked, None).alias("found")).where("found.lang <> 'und'").count() == 0
    one = docs.where("lang = 'da'")
    assert {r[0] for r in asked.where("lang < 5").select(language_id.language(asked, language_id.fit(one)).lang).collect()} == {"da"}


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """All lists of edits with up to three insertions in a row, tried one by one."""
    well_formed = re.compile("(s?(ua)+)?")
    best = (math.inf, "")
    options = []
    for role, fault in zip(roles, faults, strict=True):
        extra = 3 * (fault == "t")
        own = [("D", 4, "")]
        if fault in "t.":
            own += [("K", extra, role), ("R", 3 + extra, "u"), ("R", 3 + extra, "a")]
        options.append(own)
    inserted = [[("I", 3, r) for r in run] for n in range(3) for run in itertools.product("ua", repeat=n)]
    steps = [inserted]
    for own in options:
        steps += [[[o] for o in own], inserted]
    for chosen in itertools.product(*steps):
        edits = [e for part in chosen for e in part]
        cost = sum(e[1] for e in edits)
        if cost <= best[0] and well_formed.fullmatch("".join(e[2] for e in edits)):
            best = min(best, (cost, "".join(e[0] for e in edits)))
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("sua?"), st.sampled_from("...tbd")), max_size=3))
def test_edits_are_the_cheapest(rows):
    roles, faults = "".join(r for r, _ in rows), "".join(f for _, f in rows)
    found = conversation_repair.walk(roles, faults)
    assert (found.cost, "".join(found.audit)) == cheapest(roles, faults)


# Turns made up for the test.
SAID = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 5, "user", "And"), (1, 6, "user", "Why?"),
    (2, None, "user", "Hm."), (2, 3, None, None), (2, 3, "assistant", " \t"), (3, 1, "tool", "x" * 100_000), (4, 0, "assistant", ""),
]


def test_reports_and_repaired_turns(spark):
    rows = spark.createDataFrame([(*r, "n") for r in SAID], "conv_id long, turn int, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 1)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in jobs.repair_digests(rows, ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 0, 1, 1, 1, 8, "KKKDD", sha("system:Be brief.\nuser:Why?\nassistant:So.")),
        2: (0, 2, 0, 0, 2, 11, "KDDI", sha("user:Hm.\nassistant:")),
        3: (0, 0, 0, 1, 0, 4, "D", sha("")),
        4: (0, 1, 0, 0, 0, 4, "D", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


@pytest.mark.parametrize("parts", [1, 7])
def test_split_conversations_are_repaired_as_a_whole(spark, parts):
    draw = np.random.default_rng(11)
    said = [
        (int(conv), turn, str(draw.choice(["system", "user", "assistant", "tool"], p=[0.05, 0.45, 0.4, 0.1])), str(draw.choice(["", "a.", "b", "c!", f"{turn}."])))
        for conv, n in ((1, 400), (2, 3), (3, 90)) for turn in range(n)
    ]
    reports, repaired = conversation_repair.repair(spark.createDataFrame(said, "conv_id long, turn int, role string, text string"), parts)
    texts = {r.conv_id: r.sha256 for r in conversation_repair.conversation_digests(repaired).collect()}
    for r in reports.collect():
        own = sorted(s for s in said if s[0] == r.conv_id)
        seen, faults = set(), ""
        for _, _, role, text in own:
            faults += "b" if not text else "d" if (role, text) in seen else "." if text[-1] in ".!?" else "t"
            seen.add((role, text))
        roles = "".join(s[2][0] if s[2][0] in "sua" else "?" for s in own)
        plain = conversation_repair.walk(roles, faults)
        assert (r.audit, r.cost, r.blank, r.duplicate, r.truncated) == ("".join(plain.audit), plain.cost, *map(faults.count, "bdt"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles))
        lines = [f"{t['role'] or own[t['row']][2]}:{'' if t['row'] is None else own[t['row']][3]}" for t in plain.turns]
        assert texts.get(r.conv_id, hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_without_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert jobs.repair_digests(none, none.select("conv_id")).count() == 0
