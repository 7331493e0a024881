"""Each corpus operator against a plain version of the same rule, on small rows that include odd ones.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import byte_bpe, language_id, lm_score, personal_data
from ledgerstar.llm.decontaminate import find_benchmark_passages
from ledgerstar.llm.jaccard_join import link_near_duplicates, long_bitmap, may_be_linked, overlap_reaches, short_bitmap
from ledgerstar.llm.language_id import Pieces, fit_piece_chances, identify_languages
from ledgerstar.llm.lm_score import score_texts
from ledgerstar.llm.quality_classifier import fit_non_negative, score_quality, with_constant
from ledgerstar.llm.quality_rules import judge_documents
from ledgerstar.llm.sharding import shard_documents
from ledgerstar.llm.url_reputation import Rule, judge_urls
from ledgerstar.llm.word_blocks import WHITE_SPACE, run_hashes, split_words, texts_of

SCHEMA = "doc_id long, text string, lang string, source string, words string, key string"
LONG = " ".join(f"w{i}" for i in range(300))
NEAR = LONG.replace("w150 ", "changed ")
HALF = " ".join(f"w{i}" for i in range(150)) + " " + " ".join(f"v{i}" for i in range(150))
TEXTS = [LONG, LONG.upper(), NEAR, HALF, None, "", "  \n\t ", "one two", "One  two", "é" * 9, "x" * 20_000, "a b a b a b a b\na b\na b",
         "same words here now then", "same words here now then"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 2 else None, "host", "extra", "extra") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, byte_bpe.vocabulary_file())


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        smallest = {i: min([smallest[i], *(smallest[j] for j in sets if similar(sets[i], sets[j]))]) for i in sets}
    found = link_near_duplicates(docs).where("doc_id is not null").collect()
    assert len(found) == len(TEXTS) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), smallest[i]) for i in sets}


def test_every_link_within_a_group_of_near_copies_counts(spark):
    """Copies with one to five changed words far apart: some pairs reach the threshold, some don't."""
    words = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(24):
        changed = {(i * 7 + 20 * j) % 100: f"c{i}" for j in range(i % 5)}
        texts.append(" ".join(changed.get(place, word) for place, word in enumerate(words)))
    sets = [{tuple(text.split()[i:i + 5]) for i in range(96)} for text in texts]
    want = [sum(100 * len(a & b) >= 75 * len(a | b) for b in {frozenset(x) for x in sets} if a != b) for a in sets]
    found = link_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(set(want)) > 2 and [r.n_links for r in sorted(found)] == want


@pytest.mark.parametrize("form", [short_bitmap, long_bitmap])
def test_bitmaps_never_rule_out_a_link(form):
    """Sizes around powers of two, where the bitmaps of a pair differ in length."""
    random = np.random.default_rng(5)
    linked = 0
    for size in (1, 7, 1000, 1023, 1025, 2050, 5000):
        for cut in (0, size // 10, size // 8, size // 5, size // 4, size // 2):
            pool = random.integers(0, 2**63, size + cut, dtype=np.uint64)
            for a, b in ((pool[:size], pool[cut:]), (pool[:size], pool[cut:size])):
                a, b = np.sort(a), np.sort(b)
                if overlap_reaches(a.tobytes(), b.tobytes(), 75):
                    linked += 1
                    assert may_be_linked(form(a), form(b), 75)
    assert linked > 20


def test_long_bitmaps_tell_large_sets_apart():
    pool = np.random.default_rng(6).integers(0, 2**63, 9000, dtype=np.uint64)
    assert not may_be_linked(long_bitmap(pool[:6000]), long_bitmap(pool[3000:]), 75)


def test_benchmark_passages_are_found_whole(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"W{i}" for i in range(100, 120))), (2, "one, two!"), (3, None), (4, "never seen")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(docs, items).collect()}
    assert (found[0].n_words, found[0].n_hit, found[0].items) == (300, 20, ["1"])
    assert found[8].n_hit == 2 and found[8].items == ["2"]
    assert found[4].n_words == found[5].n_hit == 0


def test_near_passages_are_found_without_their_rarest_words(spark):
    """A word that stands only in the item, and one of the two rarest of a short item, are replaced."""
    long, short = [f"a{i}" for i in range(25)], [f"b{i}" for i in range(13)]
    items = spark.createDataFrame([("1", " ".join(long)), ("2", " ".join(short))], "item_id string, text string")
    texts = [long[:12] + ["other"] + long[13:], ["other", *short[1:]], short[1:] * 2, [short[0]], [*short[:9], "x", "x", "x", "x"]]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_near, r.n_hit) for r in find_benchmark_passages(docs, items).collect()}
    assert found[0] == (25, 0) and found[1] == (13, 0) and found[4] == (0, 0)


def test_word_statistics_and_verdicts(docs):
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert (found[0].n_words, found[0].base_failed, found[0].kept) == (300, False, True)
    assert (found[11].n_words, found[11].n_dup_lines, found[11].n_repeat_words) == (12, 1, 12)
    assert found[9].word_chars == 9 and found[4].n_words == 0 and not found[4].kept


def test_shards_are_even_and_slots_gapless(spark):
    copies = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "copy").otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    rows = shard_documents(copies, shards=7).collect()
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == 3000 and len(sizes) == 7
    assert max(sizes.values()) - min(sizes.values()) <= 60
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_shards_and_slots_follow_the_text(spark):
    """Copies stand side by side, also where one text fills many ranges, and rows without id or text have a place too."""
    texts = [None, "", *(["copy"] * 900), *(f"text {i}" * (i % 9) for i in range(1500))]
    docs = spark.createDataFrame([(None if i == 5 else i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    for shards in (3, 40):
        rows = sorted(shard_documents(docs, shards=shards).collect(), key=lambda r: (r.shard, r.slot))
        assert len(rows) == len(texts) and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
        assert [r.text_crc32 for r in rows] == sorted(zlib.crc32((text or "").encode()) for text in texts)
        assert all(r.size == len(r.text or "") + 16 for r in rows)


def test_hosts_known_to_be_bad_block_pages_without_a_rule(spark):
    """Two bad hosts of a bad domain, good ones elsewhere; one host of each domain has no known page."""
    known = [(f"http://{host}/{i}", bad) for host, bad in (("a.bad.com", True), ("b.bad.com", True), ("a.good.com", False), ("b.good.com", False),
                                                           ("x.other.org", False), ("y.other.org", False)) for i in range(40)]
    asked = ["http://a.bad.com/new", "http://a.good.com/new", "http://c.bad.com/", "http://c.good.com/", "http://a.bad.com/free/1", "http://once.org/"]
    rows = known + [(url, None) for url in asked] + [("http://once.org/1", True)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, bad boolean")
    found = {r.page_id: r for r in judge_urls(pages, [Rule("allow", "bad.com", "/free/")], outcome=F.col("bad")).collect()}
    assert [found[len(known) + i].verdict for i in range(6)] == ["block", "allow", "block", "allow", "allow", "allow"]
    assert found[len(known) + 2].host_pages == 0


def test_documents_fall_with_a_host_that_fails_nearly_always(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [("bad", "short")] * 200 + [("bad", good)] + [(f"host{i % 9}", good) for i in range(300)] + [("new", "short"), ("new", good), (None, good)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert not found[200].base_failed and not found[200].kept
    assert all(found[i].kept for i in range(201, 501)) and found[502].kept and found[503].kept


def test_word_statistics_equal_a_plain_count(spark):
    random = np.random.default_rng(14)
    parts = ["a", "b", "#c", "d|", "é", "word", "\n", "\n", " ", "\t", "\n \n", "😀", "\u00a0"]
    texts = ["".join(x + random.choice([" ", ""]) for x in random.choice(parts, random.integers(1, 80))) for _ in range(300)]
    for row in judge_documents(spark.createDataFrame([(i, "host", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        threes = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + j for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_benchmark_passages_equal_a_plain_search(spark):
    """Texts pieced together from stretches of items, with few different words, so that passages overlap and repeat."""
    random = np.random.default_rng(15)
    vocabulary = [f"w{i}" for i in range(12)]
    items = [list(random.choice(vocabulary, n)) for n in (13, 14, 30, 60, 5, 1, 12)]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(random.integers(1, 6)):
            item = items[random.integers(0, 4)]
            start = random.integers(0, len(item))
            words += item[start:start + random.integers(1, 30)] + list(random.choice(vocabulary, random.integers(0, 5)))
        texts.append(words)
    texts += [items[4], [*items[3], *items[3]], []]
    docs = spark.createDataFrame([(i, ", ".join(words).upper()) for i, words in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(str(i), " ".join(words)) for i, words in enumerate(items)], "item_id string, text string")
    found = {r.doc_id: r for r in find_benchmark_passages(docs, table).collect()}
    for i, words in enumerate(texts):
        hit, names = set(), set()
        for name, item in enumerate(items):
            size = min(13, len(item))
            passages = {tuple(item[j:j + size]) for j in range(len(item) - size + 1)}
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in passages:
                    hit.update(range(j, j + size))
                    names.add(str(name))
        assert (found[i].n_words, found[i].n_hit, sorted(found[i]["items"])) == (len(words), len(hit), sorted(names))


def test_addresses_follow_the_longest_rule(spark):
    urls = [None, "no scheme", "http://A.Net/x?y", "https://www.example.net/en/1#t", "http://b.org/de/", "http://notnet/x"]
    rules = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"))
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert [found[i].rule for i in range(6)] == [None, None, "net/", "example.net/en/", None, None]
    assert [found[i].verdict for i in range(6)] == ["allow", "allow", "block", "allow", "allow", "allow"]
    assert (found[2].host, found[2].path) == ("a.net", "/x")


def test_tokens_equal_the_public_encoder_and_decode_to_the_text(docs, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    reference = tiktoken.Encoding("test", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks, ["doc_id", "text"])
    for row in byte_bpe.decode(encoded, ranks, ["text", "ids"]).collect():
        ids = [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == reference.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_languages_are_told_apart_on_held_out_documents(spark, data_root, ranks):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    found = identify_languages(docs, F.col("doc_id") % 5 != 0, ranks).join(docs, "doc_id").where("doc_id % 5 = 0 and n_chars > 50")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_texts_without_letters_have_no_language(docs, ranks):
    found = {r.doc_id: r for r in identify_languages(docs, F.lit(True), ranks).collect()}
    assert found[4].lang_pred == found[6].lang_pred == "und" and found[4].score == 0
    assert found[0].lang_pred == "en"


def test_quality_is_recognised_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet")) for name in ("documents", "labels"))
    found = score_quality(docs, labels, F.col("doc_id") % 4 != 2).join(labels, "doc_id").where("doc_id % 4 = 2")
    rates = {r.quality: r.rate for r in found.groupBy("quality").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.95 and rates[0] < 0.15


def test_language_model_counts_and_beats_single_words(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    rows = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    held_out = [r for r in rows if r.doc_id % 5 == 1]
    assert all(r.n_known <= r.n_tokens and r.score < 0 for r in rows)
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_language_model_takes_odd_rows(docs):
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 4).collect()}
    assert (found[4].n_tokens, found[4].n_known, found[0].n_tokens) == (1, 1, 301)
    assert found[0].train_tokens == 5 * 301


def test_language_model_keeps_runs_seen_once(spark):
    """More different runs than a model of half a million would hold, nearly all seen once."""
    random = np.random.default_rng(3)
    texts = [[f"w{i}" for i in random.integers(0, 1000, 1000)] for _ in range(800)]
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [(1000, " ".join(texts[0])), (1001, " ".join(random.permutation(texts[0])))]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 1000).collect()}
    assert found[1000] > found[1001] + 1000


def test_language_model_knows_the_neighbours_of_rare_words(spark):
    words = [f"w{i}" for i in range(5000)]
    rows = [(0, " ".join(words)), (1, " ".join(words[100:200])), (2, " ".join(words[199:99:-1]))]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0).collect()}
    assert found[1] > found[2] + 100


def test_rare_bad_texts_are_learned_from_all_rows(spark):
    """One row in two hundred is of a bad kind that no label names."""
    random = np.random.default_rng(4)
    good = random.normal(0.3, 0.03, (20_000, 2)).astype(np.float32)
    mixed = random.normal(0.3, 0.03, (100_000, 2)).astype(np.float32)
    mixed[::200] = random.normal(0.9, 0.02, (500, 2))
    weights = fit_non_negative(with_constant([x.tobytes() for x in good]), spark.createDataFrame([(x.tobytes(),) for x in mixed], "features binary"), 0.995)
    scores = 1 / (1 + np.exp(-(np.hstack([mixed, np.ones((len(mixed), 1))]) @ weights)))
    assert (scores[::200] < 0.5).mean() > 0.95 and (np.delete(scores, np.s_[::200]) > 0.9).mean() > 0.99


def all_cuts(word, chances):
    """Summed probability of every way to cut a word into pieces."""
    ways = [1.0] + [0.0] * len(word)
    for end in range(1, len(word) + 1):
        ways[end] = sum(ways[start] * chances.get(word[start:end], 0) for start in range(end))
    return ways[-1]


@pytest.mark.parametrize("together", [4, 48, 100])
def test_words_and_pieces_of_any_size_are_summed_over_all_cuts(monkeypatch, together):
    monkeypatch.setattr(language_id, "TOGETHER", together)
    tokens = [b" ab", b"abc", b"cab", b"abcabcabcabcabcabcab", b"AB", b" ", b"a b", "лов".encode()]
    words = [b"a", b"abcab", b"abcabcabcabcabcabcabcabc", b"cab" * 20, "словослово".encode()]
    pieces = Pieces(tokens)
    assert pieces.longest == 20
    block = texts_of(pa.array([b" ".join(words).decode()]))
    found = split_words(block, WHITE_SPACE)
    random = np.random.default_rng(2).random((len(pieces.hashes) + 1, 2))
    random[-1] = 0
    spelled = {t.lower() for t in tokens if t != b"a b"} | {bytes([b]) for b in range(256)}
    logs = language_id.log_likelihoods(pieces, random, block.data, found.starts, found.ends - found.starts)
    for language in range(2):
        chances = {t: random[pieces.find(run_hashes(np.frombuffer(t, np.uint8), np.array([len(t)])))[0], language] for t in spelled}
        assert logs[:, language] == pytest.approx([np.log(all_cuts(b" " + w, chances)) for w in words])


def test_fit_does_not_depend_on_how_words_are_grouped(monkeypatch):
    pieces, texts = Pieces([b" ab", b"abc", b"cab", b"abcabc", b"bb"]), [["abcabcab abb bbabcab", "cab " + "abc" * 7]]
    chances = fit_piece_chances(pieces, texts)
    monkeypatch.setattr(language_id, "TOGETHER", 3)
    assert fit_piece_chances(pieces, texts) == pytest.approx(chances)


def plain_model(texts, learn):
    """Scores by a backoff model that looks up every run of words in ordinary dictionaries."""
    tokens = [[w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + ["</s>"] for text in texts]
    runs = Counter()
    for words, known in zip(tokens, learn, strict=True):
        for i in range(len(words) if known else 0):
            padded = ["<s>", "<s>", *words]
            for length in (1, 2, 3):
                runs[tuple(padded[i + 3 - length:i + 3])] += 1
    runs["<s>",] = runs["<s>", "<s>"] = sum(learn)
    total, kinds = sum(n for run, n in runs.items() if len(run) == 1) - sum(learn), sum(len(run) == 1 for run in runs) - 1

    def price(run):
        if len(run) == 1:
            return np.log10((runs[run] - 0.75 if runs[run] else 0.75 * kinds / (kinds + 1)) / total)
        prior = {2: 1000, 3: 3}[len(run)]
        if not runs[run]:
            return np.log10(prior / (runs[run[:-1]] + prior)) + price(run[1:])
        return np.log10((runs[run] + prior * 10**price(run[1:])) / (runs[run[:-1]] + prior))

    base = [sum(np.log10((runs[w,] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words) for words in tokens]
    return base, [sum(price(tuple(["<s>", "<s>", *words][i:i + 3])) for i in range(len(words))) for words in tokens]


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_language_model_equals_a_plain_backoff_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", block_bytes)
    random = np.random.default_rng(8)
    texts = [" ".join(f"W{int(x)}" for x in 40 * random.random(random.integers(1, 60))**2) for _ in range(200)]
    texts += [None, "", "w1 w2 w3", "w1 w2 w3", "nothing known here"]
    learn = [i % 5 != 1 and i < 203 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(zip(texts, learn, strict=True))], "doc_id long, text string, learn boolean")
    found = score_texts(docs.repartition(3), F.col("learn")).orderBy("doc_id").collect()
    base, score = plain_model(texts, learn)
    assert [r.base_score for r in found] == pytest.approx(base) and [r.score for r in found] == pytest.approx(score)


def test_invented_words_score_below_real_text(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("text is not null").select("doc_id", "text")
    invented = spark.createDataFrame([(-1, " ".join(f"xq{i}zz" for i in range(300)))], "doc_id long, text string")
    found = score_texts(docs.unionByName(invented), (F.col("doc_id") % 5 != 1) & (F.col("doc_id") >= 0)).collect()
    held_out = [r for r in found if r.doc_id % 5 == 1 and r.doc_id >= 0]
    real = sum(r.score for r in held_out) / sum(r.n_tokens for r in held_out)
    assert next(r.score / r.n_tokens for r in found if r.doc_id == -1) < real - 2


def test_personal_data_is_found_and_masked(spark):
    texts = ["a@b.com_x@y.org 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "é +1 (487) 555-7209.", None, "9" * 5000]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id", "text"])
    rows = {r.doc_id: r for r in found.select("doc_id", personal_data.listed(F.col("base")).alias("base"),
                                              personal_data.masked(F.col("text"), F.col("base")).alias("text")).collect()}
    assert rows[0].base == "email:0:7,email:7:15,ip:16:23,ip:24:31"
    assert rows[1].text == "card [card], not 4111 1111 1111 1112"
    assert rows[2].base == "phone:2:19" and rows[2].text == "é [phone]."
    assert rows[3].base == rows[4].base == ""


def digits_of(text):
    return re.sub("[^0-9]", "", text)


def luhn(text):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits_of(text)))]
    return sum(x // 10 + x % 10 for x in doubled) % 10 == 0


PLAIN_KINDS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits_of(m)) <= 19 and luhn(m)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits_of(m)) <= 15),
)


def plain_spans(text):
    """Each kind's pattern read from left to right."""
    found = [(m.start(), i, m.end()) for i, (_, pattern, holds) in enumerate(PLAIN_KINDS)
             for m in re.finditer(pattern, text or "") if holds(m.group())]
    return ",".join(f"{PLAIN_KINDS[i][0]}:{start}:{end}" for start, i, end in sorted(found))


def plain_mask(text, listed):
    spans = [(int(start), int(end), kind) for kind, start, end in (x.split(":") for x in listed.split(",") if x)]
    out, at = "", 0
    for start, end, kind in spans:
        if start >= at:
            out += text[at:start] + f"[{kind}]"
        at = max(at, end)
    return out + text[at:]


def test_strict_spans_and_masks_equal_a_plain_search(spark):
    """Random strings of the characters that the patterns are made of; more matches in one text than a chunk holds."""
    random = np.random.default_rng(11)
    parts = ["4111 1111 1111 1111", "+1 (487) 555-7209", "a.b@c-d.org", "10.0.0.1", "999.1.1.1", "é", " ", "-", ".", "@", "+", "(", "7", "x", "\n", "😀"]
    texts = ["".join(random.choice(parts, random.integers(1, 40))) for _ in range(400)]
    texts += [" ".join(random.choice(parts[:5], n)) for n in (63, 255, 256, 257, 700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, ["doc_id", "text"])
    for row in found.select("text", personal_data.listed(F.col("base")).alias("base"), personal_data.masked(F.col("text"), F.col("base")).alias("masked")).collect():
        assert row.base == plain_spans(row.text)
        assert row.masked == plain_mask(row.text, row.base)


def test_labelers_that_agree_with_each_other_decide_about_loose_spans(spark):
    """Numbers after a cue word and in the usual layout are taken; look-alikes that only fit the loose pattern are not."""
    random = np.random.default_rng(12)

    def number():
        return "{}-{}-{}".format(*random.integers([200, 200, 1000], [999, 999, 9999]))

    texts = [f"call +1 {number()} now" for _ in range(60)] + [f"mail to jo{i}@site.org" for i in range(60)]
    texts += [f"ip server 10.0.{i}.7" for i in range(60)] + [f"build 0{i % 10} . 300 . 1 . 999 of it" for i in range(60)]
    taken, refused, covered = "server 10 . 0 . 3 . 7", "build 0 . 300 . 1 . 999", "server 10.0.3.7"
    docs = spark.createDataFrame(list(enumerate([*texts, taken, refused, covered])), "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs, ["doc_id"]).collect()}
    n = len(texts)
    assert [tuple(s) for s in rows[n].spans] == [(7, 1, 21)] and not rows[n].base
    assert not rows[n + 1].spans
    assert rows[n + 2].spans == rows[n + 2].base and len(rows[n + 2].base) == 1


def test_loose_spans_give_way_to_strict_ones(spark):
    random = np.random.default_rng(13)
    rows = []
    for _ in range(50):
        starts = random.integers(0, 3000, (2, random.integers(1, 300)))
        rows.append([[(int(s), 0, int(s + random.integers(1, 30)), kind == 0, True, True, True) for s in starts[kind]] for kind in (0, 1)])
    span = "array<struct<start:int,kind:int,end:int,strict:boolean,known:boolean,cued:boolean,laid_out:boolean>>"
    # Strict spans of one text may overlap each other, as spans of different kinds do.
    found = spark.createDataFrame(rows, f"strict {span}, loose {span}").select(
        "strict", "loose", personal_data.apart(F.col("strict"), F.col("loose")).alias("free")).collect()
    for row in found:
        assert row.free == sorted(x for x in row.loose if not any(s.start < x.end and x.start < s.end for s in row.strict))


def test_kept_columns_may_share_names_with_results(spark):
    docs = spark.createDataFrame([(1, "a@b.org", "mine", "own", 1)], "doc_id long, text string, spans string, strict string, base int")
    row = personal_data.find_personal_data(docs, docs.columns).first()
    assert row.strict == "own" and len(row.spans) == len(row.base) == 1
    packed = personal_data.find_personal_data(docs.select(F.struct("*").alias("row"), "text"), ["row"]).first()
    assert packed.row.spans == "mine" and len(packed.spans) == 1


@pytest.mark.parametrize("apply", [
    link_near_duplicates, judge_documents, shard_documents, lambda d: score_texts(d, F.lit(True)),
    lambda d: identify_languages(d, F.lit(True), [b"a"]), lambda d: find_benchmark_passages(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: personal_data.find_personal_data(d, ["doc_id"]), lambda d: byte_bpe.encode(d, {b"a": 0}, ["doc_id"]),
    lambda d: score_quality(d, d.select("doc_id", F.lit(1).alias("quality")), F.lit(True)),
    lambda d: judge_urls(d.select(F.col("doc_id").alias("page_id"), F.col("text").alias("url")), ()),
])
def test_empty_tables_give_empty_results(docs, apply):
    assert apply(docs.limit(0)).count() == 0
