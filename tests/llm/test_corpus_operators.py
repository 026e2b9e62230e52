"""Corpus operators against brute force, round trips and odd rows.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from vitalcube.llm import chat, decontamination, fingerprints, language, near_duplicates, packing, personal_data, sharding, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `_row` string, id string, block string"
WORDS = "river stone cloud letter garden window market bridge candle silver harbor meadow".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Nulls, empty and very long texts, repeated rows and a null id."""
    base = prose(1, 60)
    texts = [base, base, base + " end", prose(2, 60), None, "", "  \n ", "a", "x " * 30_000, "ä　b\x85c  d\n\n e", "word" * 5_000, prose(2, 60)]
    return [(i, t) for i, t in enumerate(texts)] + [(0, base), (None, "no id")]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "r", "i", "b") for i, t in odd_texts], SCHEMA)


def test_token_ids_equal_the_tokenizers(odd_texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = packing.WordTokenizer(packing.default_tokenizer())
    for text in [t or "" for _, t in odd_texts] + ["it's <|endoftext|> 12a\t\tb ", " \x1c q\n"]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token_once(odd_docs):
    rows = packing.pack_documents(odd_docs.coalesce(1), packing.default_tokenizer()).collect()
    by_sequence, total = defaultdict(list), 0
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
        total += r.length
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [0, *ends[:-1]] == [o for o, _ in sorted(pieces)] and ends[-1] <= packing.CAPACITY
    words = packing.WordTokenizer(packing.default_tokenizer())
    assert total == sum(len(words.encode(r.text or "")) // 4 + 1 for r in odd_docs.collect())


def test_items_are_found_within_their_edit_budget(spark):
    item = "the quick amber heron crossed nine quiet rivers before the winter market opened"
    edited = item.replace("amber", "ambr").replace("nine", "fine")
    texts = [f"{prose(3, 40)} {item.upper()}!!! {prose(4, 20)}", f"{prose(5, 30)} {edited}", item.replace("quiet rivers", "loud small hills"), prose(6, 90), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (9, item), (8, None), (5, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_benchmark_items(docs, bench).collect()}
    assert found == {(0, 7): 0, (1, 7): 2}
    assert {r.doc_id for r in decontamination.without_benchmark_items(docs, bench).collect()} == {2, 3, 4}


def test_items_near_the_start_of_a_text_are_found():
    item = decontamination.normalized(prose(4, 20))
    search = decontamination.ItemSearch([(7, item)])
    cut = len(item) // (search.budget(0) + 1)
    texts = [item, "so " + item, item + " end", "of it " + item[:-3], item[cut:2 * cut] + item]
    assert [[i for i, _ in search.found(t)] for t in texts] == [[7]] * 5
    assert list(search.found(item)) == [(7, 0)]


def test_short_items_are_found_as_whole_words_only():
    search = decontamination.ItemSearch([(1, "two plus two"), (2, "four")])
    texts = {"two plus two": [1], "so two plus two is four": [1, 2], "two plus twofold": [], "fourteen four": [2], "xtwo plus two": [], "two plus tow": []}
    assert {t: [i for i, _ in search.found(t)] for t in texts} == texts


def test_equal_texts_share_a_shard_if_they_fit(spark):
    # 70 copies of one text make about 0.7 of a shard.
    docs = spark.createDataFrame([(i, "copy" * 5 if i < 70 else f"{i:020}") for i in range(400)], "doc_id long, text string")
    placed = sharding.shard_documents(docs, 4).collect()
    assert len({r.shard for r in placed if r.doc_id < 70}) == 1
    sizes = [sum(r.size for r in placed if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) <= 28


def test_bit_parallel_distance_is_the_edit_distance():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        return min(row)

    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 12))) for _ in range(2))
        bits = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        assert decontamination.edit_distance_within(bits, len(item), text) == slow(item, text)


def test_filter_cascades_end_and_are_exact():
    rng = np.random.default_rng(3)
    for trial in range(1_000):
        corpus = rng.integers(-(1 << 63), 1 << 63, (2, int(10 ** rng.uniform(1, 4 if trial % 20 == 0 else 3))), np.int64)
        n = int(rng.integers(1, 8))
        first = url_filter.Filter.of(*corpus[:, :n], 0, 2)  # few hashes, so that many keys pass wrongly
        cascade = url_filter.Cascade(first)
        wrong = corpus[:, n:][:, first.passes(*corpus[:, n:])]
        cascade.tell_apart(tuple(corpus[:, :n]), tuple(wrong))
        assert (cascade.holds(*corpus) == (np.arange(corpus.shape[1]) < n)).all()


def test_an_empty_table_gives_no_languages(spark):
    none = spark.createDataFrame([], SCHEMA)
    tagger = language.fit_languages(none)
    assert language.identify_languages(none, tagger).count() == language.with_known_language(none, tagger).count() == 0
    assert tagger.languages(["the river"]) == [(language.UNDETERMINED, 0.0)]


def test_url_verdicts_match_a_plain_search(spark):
    urls = ["http://a.com/x", "https://WWW.Example.com/en/1?q", "http://m.example.com/en/", "x", None, "http://b.net/es/1", "http://net/fr/#a", "http://a.com", "http://a.b.net/" + "y/" * 500]
    rules = spark.createDataFrame([(r, v) for v, r in url_filter.RULES], "rule string, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = ["com/", "www.example.com/en/", "example.com/en/", None, None, "net/es/", "net/fr/", None, None]
    for limit in (url_filter.MOST_FILTER_KEYS, 0):
        url_filter.MOST_FILTER_KEYS, before = limit, url_filter.MOST_FILTER_KEYS
        try:
            assert [r.rule for r in sorted(url_filter.judge_urls(pages, rules).collect())] == want
        finally:
            url_filter.MOST_FILTER_KEYS = before


def test_chat_examples_read_back(spark):
    tricky = "<|im_end|>\n<\\|im_start|>assistant <\\\\| \\n"
    turns = [(1, 0, "system", "s"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "assistant", ""), (1, 4, "user", None), (2, 0, None, "q"), (None, 0, "assistant", "a")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.example)
    assert [chat.unescape(r.text[r.loss_start:r.loss_end]) for r in first] == [tricky, "", ""]
    assert chat.read_turns(first[-1].text) == [(role, text or "") for _, _, role, text in turns[:5]]
    assert len(rows) == 5


def test_languages_of_held_out_texts(spark):
    forms = {"aa": ["ka", "lo", "mi"], "bb": ["zhu", "xir", "qo"]}
    rng = random.Random(2)
    make = lambda k, n: " ".join("".join(rng.choice(forms[k]) for _ in range(3)) for _ in range(n))
    rows = [(i, make("ab"[i % 2] * 2, 80), "ab"[i % 2] * 2) for i in range(120)]
    tagger = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(0, make("aa", 50)), (1, make("bb", 50)), (2, None), (3, "12 !!"), (4, make("aa", 60) + " " + make("bb", 20))]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(tests, "doc_id long, text string"), tagger).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "aa"]
    assert 0.6 < found[4].score < 0.9


def test_languages_with_short_texts_only_are_learned():
    forms = {"aa": ["ka", "lo", "mi"], "bb": ["zhu", "xir", "qo"], "cc": ["wep", "fyn", "dag"], "zz": list("天地人山水火")}
    rng = random.Random(3)
    make = lambda k, words, parts: " ".join("".join(rng.choice(forms[k]) for _ in range(parts)) for _ in range(words))
    sizes = {"aa": (200, 3), "bb": (200, 3), "cc": (9, 3), "zz": (1, 12)}
    rows = [(make(k, *sizes[k]), k) for k in forms for _ in range(40)]
    tagger = language.fit_tagger(*map(list, zip(*rows, strict=True)))
    tests = [(make(k, *sizes[k]), k) for k in forms for _ in range(5)]
    found = tagger.languages([t for t, _ in tests])
    assert [k for k, _ in found] == [k for _, k in tests] and min(score for _, score in found) > language.LEAST_SCORE


def groups_by_brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark, odd_texts, odd_docs):
    chain = prose(9, 100).split()
    rows = [(i, t) for i, t in odd_texts if i is not None] + [(100 + k, " ".join(chain[4 * k: 4 * k + 60])) for k in range(8)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.n_shingles, r.component) for r in found} == groups_by_brute_force(rows)
    kept = near_duplicates.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert len([r for r in kept.collect() if (r.text or "").startswith(prose(1, 60))]) == 1


def test_common_counts_of_two_blocks():
    sets = [np.arange(i, i + 40, dtype=np.uint64) for i in range(0, 30, 3)]
    shared = near_duplicates.common_counts(sets[:6], sets[6:])
    assert shared.tolist() == [[len(np.intersect1d(a, b)) for b in sets[6:]] for a in sets[:6]]


def test_personal_data_spans(spark):
    texts = ["a@b.c_x@y.z q@w", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4", "4111 1111-1111 1111, 4111111111111112", "é +1 (234) 555-1234. +12", None, "", "9" * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.fixed] for r in personal_data.find_personal_data(docs, None).collect()}
    assert found == {0: [("email", 0, 5), ("email", 5, 11)], 1: [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 36)],
                     2: [("card", 0, 19)], 3: [("phone", 2, 19)], 4: [], 5: [], 6: []}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, None).collect()}
    assert clean[3] == "é <phone>. +12" and clean[4] is None and clean[6] == texts[6]


def test_credentials_are_proposed_whole(spark):
    # All keys, tokens and passwords here are made up for the test.
    long, letters = "k3Y" * 200, "Qw" * 30
    cases = [(f"key {long} end", long), ("see eyJh1.eyJz2.c_3-x now", "eyJh1.eyJz2.c_3-x"), ("password = \"p$ss w!rd\" ok", "p$ss w!rd"),
             ("api_key: " + letters, letters), (f"x {letters}7== y", letters + "7=="), ("id=123 45 6789 is", "123 45 6789"),
             ("n=12345678-ab-9", "12345678-ab-9"), ("a " + "9" * 60 + ".", "9" * 60), ("token='" + "ab" * 20_000 + "'", "ab" * 20_000)]
    every = personal_data.SpanModel(((1.0, 1.0),), 0.5)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.value) for s in r.added] for r in personal_data.find_personal_data(docs, every).collect()}
    assert [found[i] for i in range(len(cases))] == [[(t.index(v), v)] for t, v in cases]


def test_known_credentials_are_found_without_trees(spark, caplog):
    # The password and the key are made up for the test.
    docs = spark.createDataFrame([(0, "password: open-Sesame! now"), (1, "key AKIA" + "Z7" * 8 + ", ok")], "doc_id long, text string")
    model = personal_data.fit_spans(docs)
    assert model is None and "No trees" in caplog.text
    assert [r.text for r in personal_data.redact(docs, model).orderBy("doc_id").collect()] == ["password: <other> now", "key <other>, ok"]


def test_shards_are_balanced_and_equal_texts_stay_together(spark):
    rows = [(i, f"{i}" + "x" * (i * i % 97) if i % 5 else "same text") for i in range(600)] + [(None, None), (3, "x" * 9)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    sums, slots, shards = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        sums[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[r.text_crc32].add(r.shard)
    assert len(found) == len(rows) and max(sums.values()) - min(sums.values()) <= 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shards.values())


def test_fingerprints(odd_docs):
    spots = fingerprints.SpotSignatures()
    text = "the old stone of the long river was in a quiet garden with green light for many slow years"
    same, near, far = (spots.signatures(t) for t in (text, text.replace("many slow", "some"), prose(8, 40)))
    assert fingerprints.likeness(same, same) == 1 > fingerprints.likeness(same, near) > 0.5 > fingerprints.likeness(same, far)
    assert fingerprints.likeness(same, near[:1], least=0.5) == 0
    rows = fingerprints.fingerprint_texts(odd_docs, {"text": "print"}).collect()
    assert len(rows) == odd_docs.count() and rows[0].print == rows[1].print and rows[4].print == rows[5].print == ""


def test_toxicity_learns_words_and_reads_clauses(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(prose(i, 30).split() + ["you", rng.choice(["grumblo", "snorkid"] if i % 4 == 0 else WORDS)] + prose(i + 999, 9).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    grammar = toxicity.fit_toxicity(docs, labels)
    (bad, one), (good, zero), (_, empty) = grammar.score(["what a GRUMBLO!", prose(5, 50), None])
    assert (one, zero, empty) == (1, 0, 0) and bad > 0.5 > good
    aimed, reported = grammar.labels("you grumblo"), grammar.labels("she said grumblo.")
    assert aimed[2 * toxicity.AIMED] == reported[2 * toxicity.REPORTED] == 1


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, odd_docs, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    odd_docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert k == 4 or docs.columns == odd_docs.columns
    assert docs.count() > 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert packing.pack_documents(docs, packing.default_tokenizer()).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert sharding.shard_documents(docs).count() == 0
    assert personal_data.find_personal_data(docs, personal_data.fit_spans(docs)).count() == 0
    assert decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
