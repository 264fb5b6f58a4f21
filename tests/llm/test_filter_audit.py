"""The filter audit against applying every order to every document; all rows are made up for the tests."""

import random
import re
from itertools import permutations

from turnstile.llm.filter_audit import audit_documents, lattice_edges

RNG = random.Random(8)
WORDS = [f"w{n}" for n in range(400)]
DOCS, LABELS = "doc_id long, text string, lang string, fails int, docs long, good int", "doc_id long, quality int, toxic int, part string"


def failed(doc_id, text, others):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = {"A"} if len(words) < 200 else set()
    found |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
    found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
    return found | ({"E"} if doc_id is not None and any(i is not None and i < doc_id and t == text for i, t in others) else set())


def expected(docs, labels):
    texts = [(i, t or "") for i, t, _ in docs]
    rows = [(lang or "", failed(i, t or "", texts), i is not None and any(x[0] == i and x[1] == 1 for x in labels),
             i is not None and any(x[0] == i and x[2] == 1 for x in labels)) for i, t, lang in docs]
    out, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left, gone = [r for r in rows if r[0] == part], []
            alone = {x: sum(r[1] == {x} for r in left) for x in order}
            for step, x in enumerate(order, 1):
                lost = [r for r in left if x in r[1]]
                left = [r for r in left if x not in r[1]]
                out[part, "".join(order), step] = (len(left), len(lost), sum(x in r[1] for r in gone), alone[x],
                                                   sum(r[2] for r in lost), sum(r[3] for r in lost))
                gone += lost
                shapley[part, x] = shapley.get((part, x), 0) + len(lost)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def text():
    words = RNG.choices(WORDS[:RNG.choice([60, 400])], k=RNG.choice([3, 150, 199, 200, 260]))
    return " ".join(words + ["A" * 60] * RNG.randint(0, 1) + ["50%"] * RNG.randint(0, 1))


def test_audit_equals_every_order_applied(spark):
    texts = [text() for _ in range(50)] + [None, "", "  \t\n\v", "One one", "ÉÀ#", "x " * 100000]
    docs = [(n, t, RNG.choice(["en", "fr", None, ""])) for n, t in enumerate(texts)]
    docs += [(100 + n, texts[n % 9], "en") for n in range(60)]  # copies, also across languages
    docs += [docs[0], docs[0], docs[70], (None, texts[1], "fr"), (None, texts[1], "fr"), (None, None, None)]
    labels = [(n, RNG.choice([0, 1, None]), RNG.choice([0, 1])) for n in range(0, 160, 2)] + [(0, 1, 1), (None, 1, 1)]
    found = audit_documents(spark.createDataFrame([(*d, 1, 2, 3) for d in docs], DOCS).repartition(4),
                            spark.createDataFrame([(*x, "z") for x in labels], LABELS))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected(docs, labels)


def test_no_documents_or_no_labels(spark):
    none, docs = spark.createDataFrame([], LABELS), spark.createDataFrame([(1, "a", "en", 0, 0, 0)], DOCS)
    assert audit_documents(docs.limit(0), none).count() == 0
    assert {(r.good_lost, r.toxic_lost) for r in audit_documents(docs, none).collect()} == {(0, 0)}


def test_every_order_is_a_path_and_weights_count_paths():
    for n in range(1, 6):
        edges = lattice_edges("ABCDE"[:n])
        assert len(edges) == n * 2 ** (n - 1) and all(e["orders"] == len(e["steps"]) for e in edges)
