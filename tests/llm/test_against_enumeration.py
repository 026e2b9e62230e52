"""Parts of the corpus operators against trying every possibility."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tokenizers

from vitalcube.llm import language, packing, sharding


@pytest.mark.parametrize("words", [1, 2, 5])
def test_label_chances_are_those_of_all_labellings(words):
    rng = np.random.default_rng(words)
    evidence, switch = rng.normal(0, 2, (3, words, 3)), rng.normal(0, 1, (3, 3))
    forward, backward = language.messages(evidence, switch, np.full(3, words))
    chance, moves = np.zeros((3, words, 3)), np.zeros((3, 3))
    for k in range(3):
        paths = list(itertools.product(range(3), repeat=words))
        weight = np.exp([sum(evidence[k, t, y] for t, y in enumerate(p)) + sum(switch[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        for path, share in zip(paths, weight / weight.sum(), strict=True):
            for t, y in enumerate(path):
                chance[k, t, y] += share
            for a, b in itertools.pairwise(path):
                moves[a, b] += share
    assert np.allclose(language.marginals(forward, backward), chance)
    assert np.allclose(language.expected_moves(evidence, switch, forward, backward), moves)


def test_words_after_the_end_of_a_text_do_not_count():
    rng = np.random.default_rng(1)
    evidence, switch = rng.normal(0, 2, (1, 6, 3)), rng.normal(0, 1, (3, 3))
    padded = language.marginals(*language.messages(evidence, switch, np.array([4])))
    alone = language.marginals(*language.messages(evidence[:, :4], switch, np.array([4])))
    assert np.allclose(padded[:, :4], alone)


def test_groups_are_spread_nearly_as_well_as_can_be():
    rng = random.Random(3)
    for _ in range(40):
        load, sizes = [rng.randrange(30) for _ in range(3)], [rng.randrange(1, 60) for _ in range(7)]

        def fullest(shards):
            full = list(load)
            for shard, size in zip(shards, sizes, strict=True):
                full[shard] += size
            return max(full)

        best = min(map(fullest, itertools.product(range(3), repeat=7)))
        assert best <= fullest(sharding.assign(load, sizes)) <= best * 4 / 3


def test_pieces_joined_are_the_documents_ids(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["stone", "river", "Straße", "12", "\n\n", "日本"]) for _ in range(n)) for n in (0, 1, 130, 1500, 2047, 2048, 9000)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces = defaultdict(list)
    for r in packing.pack_documents(docs, packing.default_tokenizer()).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
    words = packing.WordTokenizer(packing.default_tokenizer())
    for k, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(pieces[k])) == words.encode(text or "") + np.array([packing.END_ID], "<u4").tobytes()


def test_token_ids_of_random_characters_equal_the_tokenizers():
    whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words, rng = packing.WordTokenizer(packing.default_tokenizer()), random.Random(6)
    blocks = [(0x20, 0x7F), (0x09, 0x0E), (0x80, 0x250), (0x300, 0x370), (0x600, 0x700), (0x900, 0x980), (0x2000, 0x2070), (0x3000, 0x3100), (0x4E00, 0x4F00), (0x1F600, 0x1F650)]
    for _ in range(3000):
        chosen = rng.sample(blocks, 3)
        text = "".join(" " if rng.random() < 0.2 else chr(rng.randrange(*rng.choice(chosen))) for _ in range(rng.randrange(40)))
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
