"""The training-data operators against brute force, exact round trips and held-out accuracy, on small rows built here."""

from __future__ import annotations

import itertools
import json
import os
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickscope.llm import bpe, chat, class_lm, embedding_dup, exact_dedup, jobs, near_dup, packing, privacy, secret_scan, toxicity

WORDS = "stone river cloud garden window paper silver market bridge forest letter number summer winter table music".split()
DOCS = "doc_id long, text string, n_chars long, kept boolean, root string"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, with extra columns whose names the operators use themselves."""
    long = prose(1, 40_000)
    texts = [None, "", " \n\t", "a", "A a\ta", "a\n\na  a", "A a a", long, long + " end", prose(2, 60), prose(2, 60), "x" * 50_000]
    return spark.createDataFrame([(i, t, i, True, "r") for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_groups_match_plain_comparison(odd_docs, no_docs):
    texts = {r.doc_id: re.sub(r"[ \t-\r]+", " ", r.text or "") for r in odd_docs.collect()}
    for r in exact_dedup.exact_groups(odd_docs).collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
    kept = exact_dedup.keep_first(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(i for i, t in texts.items() if t == x) for x in texts.values()})
    assert exact_dedup.exact_groups(no_docs).count() == exact_dedup.keep_first(no_docs).count() == 0


def test_repeated_rows_leave_one(spark):
    twice = spark.createDataFrame([(1, "same text")] * 2 + [(2, "other")], "doc_id long, text string")
    assert sorted(r.doc_id for r in exact_dedup.keep_first(twice).collect()) == [1, 2]


def test_recipes_and_chunks_rebuild_every_text(odd_docs):
    chunks = {bytes(r.chunk_id): r.chunk for r in exact_dedup.chunk_store(odd_docs).collect()}
    for r in exact_dedup.recipes(odd_docs).join(odd_docs, "doc_id").collect():
        assert "".join(chunks[bytes(c)] for c in r.recipe) == re.sub(r"[ \t-\r]+", " ", r.text or "")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path()
    # As in use; cut at every boundary; with most words taken for long ones.
    encoders = [bpe.encoder(path), bpe.FragmentEncoder(path, fragment_bytes=1), bpe.FragmentEncoder(path, 1, long_word_bytes=4)]
    return Tokenizer.from_file(path), encoders, bpe.decoder(path)


PIECES = st.sampled_from([" ", "  ", "\n", "\t", "\xa0", "à", "é", "　", "\x1c", "\x85", "<|endoftext|>", "'s", "n't", "12", "!?", "東", "🙂", "word"])


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=40), st.lists(PIECES, max_size=14).map("".join)))
def test_fragments_give_the_ids_of_the_whole_text(tokenizer, text):
    whole, encoders, decode = tokenizer
    ids = whole.encode(text, add_special_tokens=False).ids
    assert all(encoder.encode(text.encode()).tolist() == ids for encoder in encoders)
    assert decode(np.array(ids, "int32")) == whole.decode(ids, skip_special_tokens=False) == text


def test_encode_and_decode_tables(odd_docs, no_docs):
    path = bpe.tokenizer_path()
    out = rows(bpe.decode_texts(bpe.encode_texts(odd_docs, path), path))
    assert all(out[r.doc_id].text == (r.text or "") for r in odd_docs.collect())
    assert bpe.decode_texts(bpe.encode_texts(no_docs, path), path).count() == 0


def test_first_fit_matches_a_plain_search():
    lengths = np.sort(np.random.default_rng(3).integers(1, 101, 400))[::-1]
    bins, offsets = packing.first_fit(lengths, 100)
    used: list[int] = []
    for length, got, offset in zip(lengths, bins, offsets, strict=True):
        want = next((b for b, u in enumerate(used) if u + length <= 100), len(used))
        used += [0] * (want == len(used))
        assert (got, offset) == (want, used[want])
        used[want] += length


def test_packing_holds_every_id_once(odd_docs, no_docs):
    path, size = bpe.tokenizer_path(), 128
    sequences = packing.pack_texts(odd_docs, path, size).collect()
    pieces = pd.DataFrame([(*p, r.sequence_id, r.ids[p.offset : p.offset + p.length]) for r in sequences for p in r.pieces])
    pieces.columns = ["doc_id", "start", "length", "doc_tokens", "offset", "sequence_id", "ids"]
    for r in odd_docs.collect():
        ids = np.append(bpe.encoder(path).encode((r.text or "").encode()), 0).astype("<u4")
        own = pieces[pieces.doc_id == r.doc_id].sort_values("start")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [i for piece in own.ids for i in piece] == ids.tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= size
    assert len({r.sequence_id for r in sequences}) == len(sequences) and all(len(r.ids) == sum(p.length for p in r.pieces) for r in sequences)
    assert packing.pack_texts(no_docs, path).count() == 0


def test_packing_job_sums_up_every_piece(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces, path = jobs.pack_documents(spark, str(tmp_path)).toPandas(), bpe.tokenizer_path()
    for r in odd_docs.collect():
        ids = np.append(bpe.encoder(path).encode((r.text or "").encode()), 0).astype("<u4")
        own = pieces[pieces.doc_id == r.doc_id]
        assert own.length.sum() == len(ids)
        assert all(zlib.crc32(ids[a : a + n].tobytes()) == c for a, n, c in zip(own.start, own.length, own.ids_crc32, strict=True))


def jaccard_links(texts: dict[int, str | None], threshold: float = 0.8):
    sets = {}
    for i, t in texts.items():
        words = re.findall(r"[^\W_]+", (t or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    return [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]


def components(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_similar_documents_match_all_pairs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_ROWS", 7)  # so that a small group of near copies spans several blocks
    draw, texts = np.random.default_rng(5), {r.doc_id: r.text for r in odd_docs.collect()}
    for k in range(60):
        words = prose(100 + k // 20, 150).split()
        for at in draw.integers(0, 150, k % 5):
            words[at] = "changed"
        texts[100 + k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got, links = rows(near_dup.similar_documents(docs)), jaccard_links(texts)
    root = components(texts, links)
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in texts}
    assert {i: r.class_id for i, r in got.items()} == root
    assert {r.doc_id for r in near_dup.keep_one(docs).collect()} == set(root.values())
    assert near_dup.similar_documents(no_docs).count() == 0 and near_dup.keep_one(odd_docs).columns == odd_docs.columns


def test_tries_connect_all_that_share_a_prefix(spark):
    draw = np.random.default_rng(11)
    keys = {i: [bytes([t, *draw.integers(0, 2, 16)]) for t in range(3)] for i in range(300)}
    keys |= {1000 + i: [bytes(17)] for i in range(500)}  # one string of very many documents
    signed = spark.createDataFrame([(i, [bytearray(k) for k in own]) for i, own in keys.items()], "doc_id long, trees array<binary>")
    for depth in (8, 4, 2):
        first, want = {}, []
        for i, own in sorted(keys.items()):
            want += [(first.setdefault(k[: 1 + 2 * depth], i), i) for k in own]
        edges = [(r.doc_id, r.low) for r in near_dup.candidate_edges(signed, depth).collect()]
        assert components(keys, edges) == components(keys, want)


def test_forest_finds_pairs_near_the_threshold(spark):
    texts = {}
    for k in range(400):  # pairs with a similarity just above 0.8
        words = prose(5000 + k, 260).split()
        texts[2 * k], texts[2 * k + 1] = " ".join(words), " ".join([*words[:-26], *prose(9000 + k, 26).split()])
    links = [(2 * k, 2 * k + 1) for k in range(400) if jaccard_links({i: texts[i] for i in (2 * k, 2 * k + 1)})]
    got = rows(near_dup.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert len(links) > 300 and sum(got[b].class_id == a for a, b in links) >= 0.98 * len(links)


def test_links_count_once_when_blocks_are_empty(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "BLOCK_WORDS", 60)  # so that a few near copies get more blocks than they can fill
    texts = {10 * k + i: prose(200 + k, 150) + " end" * i for k in range(12) for i in range(3)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    links = jaccard_links(texts)
    assert {i: r.n_links for i, r in rows(near_dup.similar_documents(docs)).items()} == {i: sum(i in pair for pair in links) for i in texts}


def test_similar_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dup, "TILE", 16)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 24))
    vectors = [(i, (centres[i % 12] + draw.normal(size=24) * 0.11).tolist(), i % 2) for i in range(240)]
    vectors += [(240 + i, vectors[0][1], 0) for i in range(30)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, []]
    vectors += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(320, vectors[0][1], None)]
    got = rows(embedding_dup.similar_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")), "vec_id")
    x = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors if i < 300}
    links = [(a, b) for a, b in itertools.combinations(x, 2) if vectors[a][2] == vectors[b][2] and x[a] @ x[b] >= 0.98]
    root = components([v[0] for v in vectors], links)
    assert len(links) > 500 and {i: r.component_id for i, r in got.items()} == root
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in pair for pair in links) for i in root}
    assert embedding_dup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_close_tiles_stay_within_memory():
    draw = np.random.default_rng(9)
    x = draw.normal(size=64) + draw.normal(size=(2048, 64)) * 0.01
    tracemalloc.start()
    found = sum(len(i) for i, _ in embedding_dup.near_rows(x, x, np.eye(64), 0.98))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 2048 * 2048 and peak < 200e6


def test_class_model_counts_and_beats_word_frequencies(spark, no_docs):
    left, right = WORDS[:8], WORDS[8:]  # invented texts in which the two halves of the vocabulary take turns
    draw = np.random.default_rng(8)
    texts = [" ".join(w for p in zip(draw.choice(left, 40), draw.choice(right, 40), strict=True) for w in p) for _ in range(60)]
    data = [(i, t, i % 4 == 0) for i, t in enumerate([*texts, None, "", "unseen Words ÀB"])]
    got = rows(class_lm.score(spark.createDataFrame(data, "doc_id long, text string, held_out boolean")))
    train = [w for _, t, held in data if not held for w in class_lm.tokens((t or "").encode())]
    counts = {w: train.count(w) for w in set(train)}
    for i, t, _ in data:
        words = class_lm.tokens((t or "").encode())
        base = sum(np.log10((counts.get(w, 0) + 1) / (len(train) + len(counts) + 1)) for w in words)
        r = got[i]
        assert r.base_score == pytest.approx(base) and (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.train_tokens == len(train)
    held = [r for i, r in got.items() if r.held_out and i < 60]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)
    assert class_lm.score(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_exchange_separates_alternating_words():
    pairs = np.kron([[0, 1], [1, 0]], np.ones((6, 6))) * np.random.default_rng(4).integers(1, 20, (12, 12))
    own = class_lm.exchange(pairs, classes=2)
    assert len(set(own[:6])) == len(set(own[6:])) == 1 and own[0] != own[6]


def test_gain_is_the_change_in_likelihood():
    draw = np.random.default_rng(4)
    pairs, own = draw.integers(0, 9, (10, 10)).astype(float), draw.integers(0, 3, 10)

    def likelihood(classes: np.ndarray, counts: np.ndarray) -> float:
        joint = np.eye(3)[classes].T @ counts @ np.eye(3)[classes]
        return sum(class_lm._xlogx(x).sum() * k for x, k in ((joint, 1), (joint.sum(0), -1), (joint.sum(1), -1)))

    others = pairs.copy()
    others[0] = others[:, 0] = 0
    member = np.eye(3)[own]
    right, left = pairs[0, 1:] @ member[1:], pairs[1:, 0] @ member[1:]
    gain = class_lm._gain(member.T @ others @ member, right, left, pairs[0, 0])
    want = [likelihood(np.array([c, *own[1:]]), pairs) - likelihood(own, others) for c in range(3)]
    assert gain - gain[0] == pytest.approx(np.array(want) - want[0])


def test_toxicity_on_held_out_texts(spark, no_docs):
    insults = ["nitwit", "blockhead"]  # stand-ins for toxic words in invented texts
    data = [(i, prose(i, 50) + (f" {insults[i % 2]} " if i % 3 == 0 else " ") + prose(i + 999, 50), int(i % 3 == 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in data] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in data if i % 5] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity_score(docs, model).alias("score")).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in data) and got[900] == got[901] < 0.5
    assert toxicity.fit(no_docs, labels) is None
    assert docs.select(toxicity.toxicity_score(docs, None).alias("s")).distinct().first().s == 0


def test_toxicity_does_not_grow_with_length(spark):
    draw = np.random.default_rng(12)
    rare, insults = [WORDS[i % 16] + "abcdefghij"[i // 16 % 10] + "abcdefghijklm"[i // 160] for i in range(2000)], [f"nitwit{c}" for c in "abcdefghijklmnopqrst"]
    clean = [f"{prose(i, 60)} {' '.join(draw.choice(rare, 10))}" for i in range(900)]
    # stand-ins for toxic words in invented texts
    texts = [f"{t} {' '.join(draw.choice(insults, 3))}" if i % 6 == 0 else t for i, t in enumerate(clean)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(600)], "doc_id long, toxic int"))
    long = [(0, " ".join(clean[600:])), (1, " ".join(clean[600:] * 4)), (2, " ".join(texts[600::6]))]
    long = spark.createDataFrame(long, "doc_id long, text string")
    got = {r.doc_id: r.score for r in long.select("doc_id", toxicity.toxicity_score(long, model).alias("score")).collect()}
    assert got[0] < 0.5 and got[1] < 0.5 < got[2]


# All names, numbers and addresses below are invented for the test.
PRIVATE_TEXT = "Mail jane.roe@mail.example.com or JANE.ROE@MAIL.EXAMPLE.COM, call +1 (212) 555-0147, pay 4111 1111 1111 1111 from 10.20.30.40. Maria Keller left."


def test_surrogates_keep_format_and_coreference(spark):
    data = [(1, PRIVATE_TEXT), (2, "Card 4111111111111111 of Maria Keller, not Anna Keller"), (3, "nothing here"), (4, None), (5, ""), (1, PRIVATE_TEXT)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    out = privacy.with_surrogates(docs, key="k").collect()
    assert len(out) == 6
    got = {r.doc_id: r for r in out}
    assert (got[3].text, got[4].text, got[5].text) == ("nothing here", None, "") and got[3].n_replaced == 0
    one, two = got[1].text, got[2].text
    assert got[1].n_replaced == 6 and not re.search("jane|0147|4111 1111 1111 1111|10.20.30.40|Maria|Keller", one)
    shape = re.fullmatch(r"Mail (\w+\.\w+@\w+\.\w+\.com) or (\S+), call (\+1 \(\d{3}\) \d{3}-\d{4}), pay (\d{4}(?: \d{4}){3}) from ([\d.]+)\. (\w+ \w+) left\.", one)
    assert shape and shape[1].upper() == shape[2]
    card = shape[4].replace(" ", "")
    assert card in two and sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(card))) % 10 == 0
    assert shape[6] in two and shape[6].split()[0] in privacy.GIVEN_NAMES["latin", "female"].split()
    again = {r.doc_id: r.text for r in privacy.with_surrogates(docs, key="k").collect()}
    other = {r.doc_id: r.text for r in privacy.with_surrogates(docs, key="other").collect()}
    assert again[1] == one != other[1]


def test_names_keep_coreference_and_gender(spark):
    # Invented people and numbers.
    said = "Priya Patel and Kevin Brown met Maria Keller. Mrs Keller paid John F. van der Berg; Keller and Berg left. Brownies stayed."
    phones = "(212) 555-0147 or +1 (212) 555-0147, +1 212 555 0147"
    data = [(1, said), (2, phones), (3, "Ольга Иванова и Сергей Иванов"), (4, "The River Keller flows"), (None, said), (6, "Maria Keller " * 20_000)]
    docs = spark.createDataFrame([(*d, "x") for d in data], "doc_id long, text string, n_replaced string")
    got = {r.doc_id: r for r in privacy.with_surrogates(docs, "k").collect()}
    people = re.fullmatch(
        r"(\w+) (\w+) and (\w+) (\w+) met (\w+) (\w+)\. Mrs (\w+) paid (\w+) (\w)\. van der (\w+); (\w+) and (\w+) left\. Brownies stayed\.", got[1].text)
    assert people and not {"Priya", "Patel", "Kevin", "Brown", "Maria", "Keller", "John", "F", "Berg"} & set(people.groups())
    assert people[6] == people[7] == people[11] and people[10] == people[12] and len({people[k] for k in (2, 4, 6, 10)}) == 4
    assert people[1] in privacy.GIVEN_NAMES["latin", "female"].split() and people[3] in privacy.GIVEN_NAMES["latin", "male"].split()
    a, b, c = re.fullmatch(r"(.{14}) or \+1 (.{14}), \+1 (.{12})", got[2].text).groups()
    assert a == b != "(212) 555-0147" and re.sub(r"\D", "", a) == re.sub(r"\D", "", c)
    woman, man = re.fullmatch(r"\w+ (\w+)а и \w+ (\w+)", got[3].text).groups()
    assert woman == man != "Иванов" and got[4].text == data[3][1] and got[None].text == got[1].text
    assert got[6].n_replaced == 20_000 and got[6].text == f"{people[5]} {people[6]} " * 20_000
    assert privacy.with_surrogates(docs.limit(0), "k").count() == 0


def test_surrogates_are_distinct(spark):
    numbers = spark.range(3000).select(F.format_string("10.%d.%d.1", F.expr("id div 250"), F.col("id") % 250).alias("entity"))
    found = privacy.surrogates(numbers, "k").join(numbers.withColumnRenamed("entity", "surrogate"), "surrogate", "left_anti")
    assert found.count() == found.select("surrogate").distinct().count() == 3000


def test_further_layouts(spark):
    # Made-up records.
    both = "system string, conversations array<struct<from: string, value: string>>, prompt string, messages array<struct<role: string, content: string>>, ask string, reply string"
    data = [("be kind", [("human", "hi"), ("gpt", "hello")], *[None] * 4), (None, None, "hi", [("user", "hi"), ("assistant", "yes")], None, None), (*[None] * 4, "a?", "b")]
    records = spark.createDataFrame([(r,) for r in data], f"record struct<{both.replace(' string', ': string').replace(' array', ': array').replace('::', ':')}>")
    own = chat.LAYOUTS | {("reply", "ask"): [("user", "ask"), ("assistant", "reply")]}
    got = [[tuple(t) for t in r.turns] for r in records.select(chat.canonical_turns(records, layouts=own).alias("turns")).collect()]
    assert got == [
        [("system", "be kind"), ("user", "hi"), ("assistant", "hello")], [("user", "hi"), ("assistant", "yes")], [("user", "a?"), ("assistant", "b")]]
    assert records.select(chat.canonical_turns(records).alias("turns")).collect()[2].turns is None


def test_chat_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "a\\b <|end|> <|turn|>x<|text|>", "<\\|end|>", "", None, "<<SYS>>\n\\"]  # made up to pose as control strings
    turns = [(c, t, ("user", "assistant", None)[t % 3], x) for c in range(3) for t, x in enumerate(said)] + [(7, None, "user", "first"), (7, 1, "user", "b")] * 2
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    chats = chat.format_conversations(table)
    read = chats.select("conv_id", "text", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss")).alias("loss"))
    for r in read.collect():
        own = sorted(((t is not None, t or 0, role or "", x or "") for c, t, role, x in turns if c == r.conv_id))
        assert [(t.role, t.text) for t in r.turns] == [o[2:] for o in own]
        assert r.loss == "".join(o[3] for o in own if o[2] == "assistant")
        assert "</s>" not in r.text and "[INST]" not in r.text
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    turns = [("user", "Hi"), ("assistant", "Hello")]
    records = [
        {"prompt": "Hi", "completion": "Hello"}, {"instruction": "Hi", "output": "Hello"}, {"question": "Hi", "answer": "Hello"},
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]}, {"prompt": "Hi"}, {},
    ]  # invented records
    schema = (
        "prompt string, completion string, instruction string, output string, question string, answer string, other int, "
        "messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>"
    )
    mixed = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, json string")
    mixed = mixed.select("id", F.from_json("json", schema).alias("record"))
    got = rows(mixed.select("id", chat.canonical_turns(mixed).alias("turns")), "id")
    assert all([tuple(t) for t in got[i].turns] == turns for i in range(5)) and got[5].turns is None and got[6].turns is None


def test_secret_scan_tells_keys_from_look_alikes(spark, no_docs):
    draw = np.random.default_rng(9)
    def key() -> str:
        return "".join(draw.choice(list("0123456789abcdef"), 40))

    data = [(i, prose(i, 20) + (f' token = "{key()}" ' if i % 2 else f" see commit {key()} ") + prose(i, 20), f"src{i % 3}") for i in range(300)]
    docs = spark.createDataFrame([*data, (900, None, None), (901, "", "x")], "doc_id long, text string, source string")
    found = secret_scan.candidates(docs).withColumn("is_secret", F.col("doc_id") % 2 == 1)
    got = secret_scan.scan(docs, found.where("doc_id < 200")).where("doc_id >= 200").collect()
    assert len(got) == 100 and all(r.is_secret == bool(r.doc_id % 2) for r in got)
    assert all(data[r.doc_id][1][r.start : r.start + r.length] == r.candidate for r in got)
    empty = no_docs.withColumn("source", F.lit("x"))
    assert secret_scan.scan(empty, secret_scan.candidates(empty).withColumn("is_secret", F.lit(True))).count() == 0


def test_quoted_values_are_candidates_of_any_length():
    # Passwords and keys made up for the test.
    text = """pin='x7' password: "corr-horse!" key = "0123456789abcdef0123" id 0123456789abcdef said: "two words" x="a" run abcdefghijklmnop"""
    assert [text[a:b] for a, b in secret_scan.places(text)] == ["x7", "corr-horse!", "0123456789abcdef0123", "0123456789abcdef"]
    assert secret_scan.places("") == [] and secret_scan.places('="no-digit"') == [(2, 10)]


def test_tokenizer_folder_is_a_parameter():
    assert bpe.tokenizer_path("/models", "other.json") == os.path.join("/models", "other.json")


def test_class_model_beats_word_frequencies_on_a_small_table(spark, sf_small):
    held_out = jobs.score_documents(spark, sf_small).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_class_model_scores_rows_with_one_id_apart(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "HEAD", 3)  # most words are rare ones, whose counts are joined
    texts = [prose(5, 30), prose(6, 20), prose(5, 30)]
    docs = spark.createDataFrame([(1, texts[0], False), (1, texts[1], False), (2, texts[2], False)], "doc_id long, text string, held_out boolean")
    got = sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in class_lm.score(docs).collect())
    assert [g[:2] for g in got] == [(21, 21), (31, 31), (31, 31)] and got[1] == got[2]


# Documents made up for the test.
def test_pipeline_keeps_one_clean_copy_and_no_private_data(spark, tmp_path):
    import corpus_pipeline

    toxic = [(i, prose(i, 60) + " vile scum idiots", 1) for i in range(1, 40)]
    clean = [(i, prose(i, 60), 0) for i in range(100, 160)]
    long = prose(900, 200)
    other = [(200, clean[0][1]), (201, clean[0][1].replace(" ", "\n")), (202, long), (203, long + " coda"), (204, "Write to ann@mail.example today."), (205, None)]
    docs = [(i, t, "en", "web", len(t or "")) for i, t, *_ in [*toxic, *clean, *other]]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, t) for i, _, t in [*toxic[:-5], *clean[:-5]]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for s in packed for p in s.pieces} == {i for i, *_ in clean} | {202, 204, 205}
    decode = bpe.decoder(bpe.tokenizer_path())
    texts = "".join(decode(np.array(s.ids, "int32")) for s in packed)
    assert "Write to " in texts and "ann@mail.example" not in texts and "vile" not in texts
