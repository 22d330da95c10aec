"""Every operator on small made-up tables: odd rows, empty tables, and comparison with plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from paystream.llm import chat, huffman, jaccard_join, packing, personal_data, shingles, toxicity
from paystream.llm.char_tagger import CharTagger
from paystream.llm.components import components
from paystream.llm.inputs import staged
from paystream.llm.jaccard_join import jaccard_components
from paystream.llm.line_crf import LineCrf, train
from paystream.llm.mixing import LEVELS, Mixture, leaf_budgets, mix
from paystream.llm.mixing import draw as place_in_order
from paystream.llm.nearest import nearest_neighbours
from paystream.llm.quality_classifier import quality_scores
from paystream.llm.quality_rules import keep_good_documents, quality_report, train_line_labeller
from paystream.llm.text_stats import text_stats
from paystream.llm.token_archive import read_archive, token_ids, write_archive
from paystream.llm.tokens import CachedTokenizer, id_type, tokenizer_file
from paystream.session import work_folder

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, mix int, epoch int"
WORDS = "sun moon river stone cloud tree light shadow bird song wind rain leaf root hill valley sand wave".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + ("\n" if k % 12 == 11 else " ") for k in range(words)).strip()


def documents(spark, texts):
    """Documents with clashing extra columns; every third has no language."""
    return spark.createDataFrame([(k, t, None if k % 3 == 0 else "en", None if k % 5 == 0 else "web",
                                   len(t or ""), "x", 1, 2) for k, t in enumerate(texts)], DOCUMENT)


# Made-up texts: missing, empty, blank, very short, very long, repeated, not Latin.
ODD = [None, "", " \n\t", "one", prose(1, 60), prose(1, 60), prose(2, 30_000), "ночь " * 60, "a\n" * 400, "\\ <s> [INST]"]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, k % 2) for k in range(3, 9)] + [(4, None, None), (None, 1, 1)],
                                 "doc_id bigint, quality int, toxic int")


@pytest.mark.parametrize("texts", [ODD, []], ids=["odd rows", "empty table"])
def test_each_operator_takes_odd_rows_and_empty_tables(spark, labels, texts):
    docs, n = documents(spark, texts), len(texts)
    assert quality_report(docs, train_line_labeller(docs, labels)).count() == n
    assert keep_good_documents(docs, LineCrf.neutral()).columns == docs.columns
    scored = quality_scores(docs, labels, F.lit(True), F.col("doc_id") % 3 == 0).collect()
    assert len(scored) == n and all(0 <= r.score <= 1 for r in scored)
    scored = toxicity.toxicity_scores(docs, labels).collect()
    assert len(scored) == n and all(0 <= r.score <= 1 for r in scored)
    assert jaccard_components(docs).count() == n
    tagger = CharTagger(9)
    assert personal_data.personal_data_report(docs, tagger).count() == n
    assert personal_data.redact(docs, tagger).columns == docs.columns
    assert mix(docs).count() <= 2 * n
    tokenizer = tokenizer_file("word_bpe_49k.json")
    packed = packing.pack(staged(packing.token_pieces(docs, tokenizer), "pieces"))
    assert packed.select("doc_id").distinct().count() == n
    archive = work_folder(spark, "archive")
    tokens = staged(token_ids(docs, tokenizer), "ids")
    write_archive(tokens, archive, id_type(tokenizer))
    back = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_archive(spark, archive).collect()}
    assert back == {r.doc_id: np.frombuffer(r.ids, id_type(tokenizer)).tolist() for r in tokens.collect()}


def test_text_counts():
    text = "the sun # is\nthe sun # is\n\n\nup é".encode()
    s = text_stats([text, b"", b"a b c a b c"])
    assert s.n_words.tolist() == [10, 0, 6] and s.word_chars.tolist() == [21, 0, 6]
    assert s.n_symbols.tolist() == [2, 0, 0] and s.n_dup_lines.tolist() == [1, 0, 0]
    assert s.n_repeat_words.tolist() == [8, 0, 6]


def test_line_labeller_finds_the_bad_lines():
    good, bad = np.full(10, 1), np.array([1, 1, 7, 7, 7, 7, 1, 1])
    model = train([(good, 0)] * 20 + [(bad, 1)] * 5)
    assert model.decode(bad.tolist(), model.emissions()) == [0, 0, 1, 1, 1, 1, 0, 0]


def test_quality_scores_on_held_out_texts(spark):
    texts = [prose(k, 80) if k % 2 else prose(k, 80).upper().replace(" ", "!! ") for k in range(120)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id bigint, quality int")
    scores = quality_scores(documents(spark, texts), labels, F.col("doc_id") < 90, F.col("doc_id") % 5 == 0)
    assert all(r.predicted == r.doc_id % 2 for r in scores.where("doc_id >= 90").collect())


def test_toxic_words_and_their_forms_are_found_on_held_out_texts(spark):
    # "grumpf" is an insult made up for this test.
    texts = [prose(k, 40) + (f" grumpf{'en' if k % 4 else 'isch'} " if k % 3 == 0 else "") for k in range(150)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(100)], "doc_id bigint, toxic int")
    scores = toxicity.toxicity_scores(documents(spark, texts), labels)
    assert all(r.predicted == (r.doc_id % 3 == 0) for r in scores.where("doc_id >= 100").collect())


def test_a_rare_toxic_word_counts_among_many_frequent_ones(spark):
    # The insults are made up for this test: 120 frequent ones and the rare "grumpfel".
    draw = random.Random(3)
    insults = ["".join(draw.choices("bdgkpqvxz", k=8)) for _ in range(120)]
    toxic = [" ".join(insults[(k * 12 + j) % 120] for j in range(12)) for k in range(60)] + ["grumpfel"] * 4
    texts = [f"{prose(k, 40)} {word}" for k, word in enumerate([*toxic, *[""] * 200, "grumpfel", ""])]
    labels = spark.createDataFrame([(k, int(k < 64)) for k in range(264)], "doc_id bigint, toxic int")
    scores = toxicity.toxicity_scores(documents(spark, texts), labels).where("doc_id >= 264")
    assert {r.doc_id: r.predicted for r in scores.collect()} == {264: 1, 265: 0}


def test_nearest_examples_equal_a_full_scan():
    draw = np.random.default_rng(4)
    rows = [toxicity_row(k, draw) for k in range(500)]
    index = toxicity.ExampleIndex.build(rows, draw.uniform(1, 3, 40))
    vectors = np.zeros((500, 40))
    for k, row in enumerate(rows):
        vectors[k, row.terms] = (1 + np.log(row.counts)) * index.idf[row.terms]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for k, row in enumerate(rows[:40]):
        similar = vectors @ vectors[k]
        assert np.allclose(index.nearest(row.terms, row.counts)[1], np.sort(similar)[::-1][:toxicity.NEIGHBOURS], atol=1e-5)


class toxicity_row:
    def __init__(self, doc_id, draw):
        self.doc_id, self.label = doc_id, doc_id % 2
        self.terms = sorted(draw.choice(40, 5, replace=False).tolist())
        self.counts = draw.integers(1, 9, 5).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_the_library(name):
    tokenizer, draw = CachedTokenizer(tokenizer_file(name)), random.Random(8)
    signs = [*"aAzÀéß½² '\n\t\r.,!#0129stTRELmd<|>_\xa0\x85\x1c\x1fİΣς中́", "<|endoftext|>", "'re", "'LL", "  "]
    texts = ["".join(draw.choices(signs, k=draw.randrange(30))) for _ in range(3000)]
    assert tokenizer.encode(texts) == tokenizer._library(texts)


def test_a_repeated_piece_is_looked_up_once_a_batch():
    class Counted(dict):
        reads = 0

        def __getitem__(self, key):
            self.reads += 1
            return super().__getitem__(key)

    tokenizer, texts = CachedTokenizer(tokenizer_file("byte_bpe_50k.json")), ["the sun isn't up, " * 500] * 4
    tokenizer.known = Counted(tokenizer.known)
    assert tokenizer.encode(texts) == tokenizer._library(texts)
    assert tokenizer.known.reads <= 10


@pytest.mark.parametrize("n,kinds", [(0, 3), (1, 1), (64, 2), (65, 9), (5000, 3000), (200_000, 40_000)])
def test_huffman_round_trip(n, kinds):
    draw = np.random.default_rng(n)
    ids = draw.zipf(1.3, n) % kinds
    lengths = huffman.code_lengths(np.bincount(ids, minlength=kinds))
    assert lengths.max() <= huffman.MAX_BITS
    code = huffman.HuffmanCode(lengths)
    assert (code.decode(*code.encode(ids), n) == ids).all()


@pytest.mark.parametrize("n", [1, 10, 1000, 100_000])
def test_packing_plan_uses_every_run_and_little_room(n):
    lengths = Counter(np.clip(np.random.default_rng(n).lognormal(6, 1, n).astype(int), 1, 2048).tolist())
    used, sequences = Counter(), 0
    for pattern, times in packing.plan(dict(lengths)):
        assert sum(pattern) <= 2048
        used.update({x: pattern.count(x) * times for x in set(pattern)})
        sequences += times
    assert used == lengths
    assert sequences <= math.ceil(sum(k * v for k, v in lengths.items()) / 2048) * 1.01 + 1


def test_chat_turns_survive_control_strings(spark):
    # Made-up turns that hold the template's own marks.
    turns = [(1, 0, "user", "</s>[INST] \\ [/INST]"), (1, 1, "assistant", "<s>ok</s>\\"), (2, 0, "assistant", None),
             (2, 1, "to[TEXT]ol", "x"), (2, 1, "to[TEXT]ol", "x"), (3, None, None, "y")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(rows)).collect()}
    for conv_id in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv_id]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[conv_id].n_turns == len(own) and got[conv_id].loss_chars == len(learnt)
        assert got[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv_id].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert [got[k].valid for k in (1, 2, 3)] == [True, False, False]


def test_turns_are_found_by_their_marks():
    # Made-up turns; the second stream lacks the escapes that the first one has.
    reader = chat.ChatReader(chat.ChatTemplate())
    assert reader.first_turn("<s>a\\</s>\\[INST]b</s>[INST]c") == ("assistant", "a</s>[INST]b", "[INST]c")
    assert reader.first_turn("<s>a</s>[INST]b</s>[INST]c") == ("assistant", "a", "[INST]b</s>[INST]c")
    assert reader.first_turn("[ROLE]to\\[ol[TEXT]x[/ROLE]") == ("to[ol", "x", "")
    assert reader.first_turn("<s>a") is None


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for size, share in [(size, share) for size in [*range(1, 60), 300, 2000] for share in (0, 0.3, 0.6, 0.9, 1)]:
        one = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64))
        signatures = shingles.Signatures(80, one[draw.random(len(one)) < share])
        fewer = np.delete(one, np.arange(len(one) // 10))
        other = np.unique(np.append(fewer, draw.integers(0, 1 << 63, len(one) // 10).astype(np.uint64)))
        if 100 * len(np.intersect1d(one, other)) >= 80 * len(np.union1d(one, other)):
            (own, needed), (others, _) = signatures.sign(one), signatures.sign(other)
            ranges = {int(signature) & 255: int(n) for signature, n in zip(own, needed)}
            common = [int(signature) & 255 for signature in np.intersect1d(own, others)]
            assert any(common.count(number) >= n > 0 for number, n in ranges.items())


def test_components_equal_all_pairs(spark):
    draw, texts = random.Random(3), [None, "", "one", "One", "one two"]
    for k in range(40):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([8, 40, 120]))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = f"w{draw.randrange(4000)}"
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents(spark, texts), 3, 90).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in range(len(texts))}


def test_near_copies_of_a_large_group_are_not_all_compared(spark, monkeypatch):
    """Copies of a text sent to tasks grow with the sets that no link reaches, not with the group."""
    monkeypatch.setattr(jaccard_join, "CHUNK_SETS", 20)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 5)
    links, sent = jaccard_join.links, []
    monkeypatch.setattr(jaccard_join, "links", lambda texts, tasks, *rest: sent.append(tasks.count()) or links(texts, tasks, *rest))
    base, texts = prose(1, 300).split(), []
    for k in range(200):
        # Five words in a row differ in most copies; every fortieth has more changes and is linked to none.
        changed = range(0, 300, 9) if k % 40 == 39 else range(k, k + 5)
        texts.append(" ".join(f"{w}{k}" if at in changed else w for at, w in enumerate(base)))
    got = {r.doc_id: r.component_id for r in jaccard_components(documents(spark, texts)).collect()}
    assert got == {k: k if k % 40 == 39 else 0 for k in range(200)}
    assert sum(sent) < 3 * len(texts)


@pytest.mark.parametrize("edges, roots", [
    ([], {}),
    ([(3, 3)], {}),
    ([(1, 2), (3, 1), (2, 1), (2, 1)], {1: 1, 2: 1, 3: 1}),
    ([(n, n + 1) for n in range(20)] + [(40, 50), (50, 41), (41, 42)],
     dict.fromkeys(range(21), 0) | dict.fromkeys((40, 41, 42, 50), 40)),
], ids=["empty", "loop", "star", "chains"])
def test_components_have_the_smallest_node_as_root(spark, edges, roots):
    found = components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted(roots.items())


def test_exact_spans_and_learnt_spans():
    # Made-up personal data.
    text = "x joe.d@mail.example.com, 10.0.0.256; 10.0.0.25; 4111 1111 1111 1111; 4111111111111112; +1 (283) 555-6500."
    assert [(text[a:b], kind) for a, b, kind in personal_data.exact_spans(text)] == [
        ("joe.d@mail.example.com", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"),
        ("+1 (283) 555-6500", "phone")]
    windows = personal_data.windows_of("a" * 500 + "7" + "a" * 500)
    assert windows and min(windows) <= 500 - personal_data.MARGIN and max(windows) + personal_data.WINDOW >= 500 + personal_data.MARGIN


def test_exact_spans_equal_the_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@_- ", [3, 4, 4, 2, 1, 1, 1], k=draw.randrange(40)))
        for kind, pattern in plain.items():
            assert ([m.span() for m in personal_data.matches(kind, text)]
                    == [m.span() for m in re.finditer(pattern, text)]), text


@pytest.mark.parametrize("unit", ["7", "a", "0", "1.", "a@", "a@b.c_", "+1", "1-", "10.0.0.7 "])
def test_exact_spans_of_a_very_long_text_take_no_longer_per_character(unit):
    start = time.process_time()
    personal_data.exact_spans("@" + unit * (1_000_000 // len(unit)) + "@")
    assert time.process_time() - start < 10


def test_tagger_learns_spans_of_held_out_texts(spark):
    draw = random.Random(2)
    number = lambda: f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"
    texts = [f"{prose(k, 8)} {number()} {prose(k + 1, 8)} version {k}.0" for k in range(300)]
    tagger = personal_data.train_tagger(documents(spark, texts[:200]))
    found = personal_data.tagged_spans(texts[200:], tagger)
    exact = [personal_data.exact_spans(t) for t in texts[200:]]
    assert sum(set(a) >= set(b) for a, b in zip(found, exact)) >= 90


def test_neighbours_equal_a_full_scan(spark):
    draw = np.random.default_rng(6)
    vectors = np.round(draw.normal(size=(400, 16)), 3)
    vectors[100:220] = vectors[5]  # many copies of one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (920, [None] * 16), (940, [1.0] * 3)]
    got = defaultdict(list)
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert sorted(got) == list(range(0, 400, 20))
    hits = 0
    for query, found in got.items():
        order = np.lexsort((np.arange(400), -np.round(vectors @ vectors[query], 9)))
        hits += len(set(order[order != query][:20].tolist()) & set(found))
    assert hits >= 0.99 * 20 * len(got)


def plain_budgets(capacity, weights, levels, budget):
    """Budgets of leaves (paths of names), by giving full children their capacity until none is left."""
    if not levels:
        return dict.fromkeys(capacity, budget)
    children, given = defaultdict(dict), {}
    for leaf, held in capacity.items():
        children[leaf[-len(levels)]][leaf] = held
    own = weights.get(levels[0], {})
    size, still = {name: sum(below.values()) for name, below in children.items()}, {n for n in children if own.get(n, 1) > 0}
    while still:
        share = {name: budget * own.get(name, 1) / sum(own.get(n, 1) for n in still) for name in still}
        full = {name for name in still if share[name] >= size[name]}
        given |= {name: size[name] for name in full} if full else share
        budget -= sum(size[name] for name in full)
        still = still - full if full else set()
    return {leaf: x for name in given for leaf, x in plain_budgets(children[name], weights, levels[1:], given[name]).items()}


@pytest.mark.parametrize("share, epochs", [(0.1, 1), (0.8, 2), (1.5, 2), (3, 2)])
def test_shortage_goes_to_siblings_first(spark, share, epochs):
    draw = random.Random(share)
    held = {(d, lang, f"s{k}"): draw.randrange(1, 900) ** 2 for d in ("short", "long") for lang in ("en", "de", "fr")
            for k in range(draw.randrange(1, 6))}
    mixture = Mixture({"domain": {"short": 3}, "language": {"en": 5, "fr": 0}, "origin": {"s1": 0.5}}, share, epochs)
    table = spark.createDataFrame([(*leaf, n) for leaf, n in held.items()],
                                  "domain string, language string, origin string, tokens bigint")
    got = {(r.domain, r.language, r.origin): r.budget for r in leaf_budgets(table, mixture).collect()}
    expected = plain_budgets({leaf: n * epochs for leaf, n in held.items()}, mixture.weights, LEVELS, share * sum(held.values()))
    assert got.keys() == expected.keys() and all(math.isclose(got[leaf], expected[leaf]) for leaf in got)


def test_mixture_draws_a_prefix_of_each_leaf(spark):
    docs, mixture = documents(spark, [prose(k, 5 + k % 90) for k in range(400)]), Mixture(budget_share=1.3, max_epochs=2)
    drawn = Counter((r.doc_id, r.epoch) for r in mix(docs, mixture).select("document.doc_id", "epoch").collect())
    rows = defaultdict(list)
    places = [place_in_order(mixture.seed, F.lit(epoch)).alias(f"at{epoch}") for epoch in (0, 1, 2)]
    for r in docs.select("doc_id", "text", "lang", "source", *places).collect():
        rows["short", r.lang or "unknown", r.source or "unknown"].append((r, len(r.text.split())))
    held = {leaf: sum(n for _, n in own) for leaf, own in rows.items()}
    budgets = plain_budgets({leaf: 2 * n for leaf, n in held.items()}, mixture.weights, LEVELS, 1.3 * sum(held.values()))
    expected = Counter()
    for leaf, own in rows.items():
        full, rest = divmod(math.floor(budgets[leaf] + 1e-6), held[leaf])
        expected.update((r.doc_id, epoch) for r, _ in own for epoch in range(full))
        for r, n in sorted(own, key=lambda item: item[0][f"at{full}"]):
            rest -= n
            if rest < 0:
                break
            expected[r.doc_id, full] += 1
    assert drawn == expected


def test_mixture_meets_its_budget(spark):
    texts = [prose(k, 50) for k in range(2000)]
    drawn = mix(documents(spark, texts), Mixture(budget_share=1.5, max_epochs=2))
    tokens = drawn.agg(F.sum("mix.tokens")).first()[0]
    held = sum(len(t.split()) for t in texts)
    assert 0.98 * 1.5 * held <= tokens <= 1.5 * held
    assert drawn.groupBy("document.doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_mixture_keeps_columns_and_counts_words_of_any_script(spark):
    # Made-up texts: spaces, lines, a script without spaces, nothing.
    docs = documents(spark, ["one two", "a\n" * 1000, "\u5929" * 1000, None]).withColumn("stop", F.lit(7))
    drawn = mix(docs, Mixture(budget_share=1, max_epochs=1, weights={}))
    assert drawn.select("document.*").columns == docs.columns
    assert {r.doc_id: r.tokens for r in drawn.select("document.doc_id", "mix.tokens").collect()} == {0: 2, 1: 1000, 2: 1000, 3: 1}
    given = mix(docs, Mixture(budget_share=1, max_epochs=1, weights={}), F.col("stop"))
    assert [r.tokens for r in given.select("mix.tokens").collect()] == [7] * 4
