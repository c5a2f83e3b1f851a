import random
from itertools import permutations

import numpy as np

from tabml.llm import interactions

WHITE = " \t\n\x0b\x0c\r"


def fails(text, earlier):
    words = "".join(" " if c in WHITE else c for c in text).split(" ")
    words = [w for w in words if w]
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": text in earlier}


def expected(docs, labels):
    """Every order applied filter by filter, document by document."""
    parts, rows = {}, {}
    for i, text, source in docs:
        text, earlier = text or "", {t or "" for j, t, _ in docs if j is not None and (i is None or j < i)}
        parts.setdefault(source or "", []).append((fails(text, earlier), labels.get(i, (0, 0))))
    for part, own in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                total[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(d[0][f] for d in own) - len(gone),
                    sum(d[0][f] and sum(d[0].values()) == 1 for d in own), sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_equals_filters_applied_one_by_one(spark):
    rng = random.Random(5)
    docs = []
    for i in range(150):
        words = [rng.choice(["é", "word", "Aa", "x#", " "]) + str(rng.randint(0, rng.choice([20, 900]))) for _ in range(rng.choice([20, 49, 50, 80]))]
        docs.append((i, rng.choice(WHITE).join(words), rng.choice(["web", "book", None, ""])))
    docs += [(200 + i, rng.choice(docs[:20])[1], "web") for i in range(60)]
    docs += [(300, None, "web"), (301, "", None), (None, "", "web"), (None, docs[3][1], "book"), (302, "Z", "one"), (5, docs[5][1], "web")]
    labels = {i: (rng.choice([0, 1]), rng.choice([0, 1, None])) for i in range(0, 260, 2)}
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, part int, digest string").repartition(5)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = interactions.audit_text_filters(df, known).collect()
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in got} == expected(docs, labels)
    assert len(got) == 600 * 3 + 600  # web, book, one and the empty part
    assert interactions.audit_text_filters(df.limit(0), known).count() == 0


def test_potentials_give_mean_removals():
    counts = [3, 5, 0, 2, 7, 1, 0, 4]  # documents by the filters they fail
    potential = interactions.potentials(interactions.removals(np.array(counts)))
    for i in range(3):
        total = 0
        for order in permutations(range(3)):
            earlier = sum(1 << j for j in order[:order.index(i)])
            total += sum(c for s, c in enumerate(counts) if s >> i & 1 and not s & earlier)
        assert potential[7] - potential[7 ^ (1 << i)] == total
