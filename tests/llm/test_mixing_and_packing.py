import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabml.llm import mixing, packing


@pytest.mark.parametrize("weights", [[1], [5, 3, 2], [0.7, 0.1, 0.1, 0.05, 0.05], [1] * 7, [9.5 ** 0.5] + [1] * 19,
                                     [150 ** 0.5] + [1] * 299])
def test_order_stays_within_one_block_of_the_weights(weights):
    slots = 40_000
    order = np.fromiter(islice(mixing.turns(weights), slots), int, slots)
    for i, weight in enumerate(weights):
        target = np.arange(1, slots + 1) * (weight / sum(weights))
        assert np.abs((order == i).cumsum() - target).max() < 1


def test_schedule_gives_every_block_one_slot():
    blocks = {"a": 5000, "b": 2048, None: 3, "unweighted": 7}
    taken = defaultdict(dict)
    for source, stretch, slots in mixing.schedule(blocks, {"a": 2, "b": 1, None: 1}):
        taken[source][stretch] = list(slots)
    order = {s: [slot for k in range(len(parts)) for slot in parts[k]] for s, parts in taken.items()}
    assert {s: len(slots) for s, slots in order.items()} == blocks
    assert sorted(slot for slots in order.values() for slot in slots) == list(range(sum(blocks.values())))
    assert min(order["unweighted"]) == 5000 + 2048 + 3


def test_mix_keeps_all_rows_and_weights(spark):
    rows = [(i, "big" if i % 3 else "small" if i % 2 else None, "x") for i in range(3000)] + [(7, "big", "y")] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, slot string").repartition(5)
    got = sorted(mixing.mix_sources(df, {"big": 1, "small": 3, None: 1}, block_docs=4).collect(), key=lambda r: r.position)
    assert Counter((r.doc_id, r.source) for r in got) == Counter(r[:2] for r in rows)
    assert len({r.position for r in got}) == len(rows)
    slots = {r.slot: r.source for r in got}
    assert sorted(slots) == list(range(len(slots)))
    # Until the first source runs out, every source is less than a block from its share.
    seen = Counter()
    for t in range(200):
        seen[slots[t]] += 1
        assert all(abs(seen[s] - w * (t + 1)) < 1 for s, w in (("big", .2), ("small", .6), (None, .2)))
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_plan_is_whole_and_tight():
    rng = random.Random(0)
    for capacity, n in ((100, 3000), (4096, 20_000), (64, 5)):
        counts = Counter(min(capacity, max(1, int(rng.lognormvariate(0, 1) * capacity / 5))) for _ in range(n))
        runs = packing.plan_sequences(counts, capacity)
        placed = Counter()
        for lengths, count in runs:
            assert sum(lengths) <= capacity and count > 0
            for length in lengths:
                placed[length] += count
        assert placed == counts
        least = -(-sum(k * c for k, c in counts.items()) // capacity)
        assert sum(r.count for r in runs) <= max(least + 1, 1.01 * least)


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    odd = ["Héllo", "WORLD!!", "don't", "x\x01y", "\x01", "a b", "́e", "ΟΔΟΣ", "12345", "<|endoftext|>", "今天", "🙂", "ſ", "İ"]
    texts = [rng.choice(["", " ", "\n"]).join(w + " " for w in rng.choices(odd, k=rng.randint(0, 80))) for _ in range(150)]
    docs = list(enumerate([*texts, None, "", " \n ", "word " * 9000]))
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, length int").repartition(3)
    rows = packing.pack_documents(df, path, capacity=256).collect()
    whole = Tokenizer.from_file(path)
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
    for i, text in docs:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sorted(pieces[i]) == list(range(-(-len(ids) // 256)))
        for k, r in pieces[i].items():
            own = ids[k * 256:(k + 1) * 256]
            assert (r.start, r.length, r.ids_crc32) == (k * 256, len(own), zlib.crc32(own.tobytes()))
    filled = defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256
    assert packing.pack_documents(df.limit(0), path).count() == 0
