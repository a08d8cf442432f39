import re
from collections import Counter
from itertools import permutations

from tablecraft.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, failed int"


def removals(docs, labels):
    """Apply the filters one after another in plain Python."""
    good = {d for d, quality, _ in labels if quality == 1}
    toxic = {d for d, _, bad in labels if bad == 1}
    judged = []
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 4,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            any(i is not None and doc_id is not None and i < doc_id and (t or "") == text for i, t, *_ in docs),
        ]
        judged.append((lang or "", {c for c, failed in zip("ABCDE", fails) if failed}, doc_id))
    out, shares = {}, Counter()
    for part in {p for p, _, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(f, d) for p, f, d in judged if p == part]
            everybody = left
            for step, letter in enumerate(order, 1):
                removed = [(f, d) for f, d in left if letter in f]
                left = [(f, d) for f, d in left if letter not in f]
                failing = [f for f, _ in everybody if letter in f]
                lost = [sum(d in marked for _, d in removed) for marked in (good, toxic)]
                out[part, order, step] = (len(left), len(removed), len(failing) - len(removed), failing.count({letter}), *lost)
                shares[part, letter] += len(removed)
    return {(p, o, k): (*v, shares[p, o[k - 1]]) for (p, o, k), v in out.items()}


def audited(spark, docs, labels):
    table = spark.createDataFrame(docs, DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.combinations(filter_audit.failed_filters(table, least_words=4), marks)
    return {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.filter_orders(found).collect()}


def test_every_order_matches_filters_applied_one_by_one(spark):
    long = "one two three four five " * 5000
    texts = ["a b c d e", "a b c d e", "A b c d e", "x x x x x x", None, "", "é è b\x1cc d e $", "Große Wörter | viele hier", long, long, "a\tb\nc d\x0be"]
    # Repeated rows, ids in no order, ids that are null, and input columns named like the results.
    docs = [(i * 7 % 23, t, lang, "x", 9) for i, (t, lang) in enumerate(zip(texts * 2, ["en", "de", None] * 8))]
    docs += [docs[0], docs[0], (None, "a b c d e", "en", None, None), (None, "a b c d e", "en", None, None), (2**60 + 1, "a b c d e", "", None, 1)]
    labels = [(0, 1, 0), (7, None, 1), (14, 1, None), (14, 0, 1), (None, 1, 1), (999, 1, 1)]
    assert audited(spark, docs, labels) == removals(docs, labels)


def test_no_documents_give_no_report(spark):
    assert audited(spark, [], [(1, 1, 1)]) == {}
