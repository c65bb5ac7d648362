"""The filter audit against running the filters in every order."""

import random
import re
from itertools import permutations

from orderloom.llm import filter_audit


def fails(text, ids_before):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": ids_before,
    }


def by_running(documents, labels):
    first = {}
    for doc_id, text, _ in documents:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = [(source or "", fails(text or "", doc_id is not None and doc_id > first[text or ""]), labels.get(doc_id, (0, 0))) for doc_id, text, source in documents]
    out = set()
    for part in {row[0] for row in rows}:
        own = [row for row in rows if row[0] == part]
        steps, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [row for row in left if row[1][name]]
                left = [row for row in left if not row[1][name]]
                total[name] += len(gone)
                redundant = sum(row[1][name] for row in own) - len(gone)
                alone = sum(row[1][name] and sum(row[1].values()) == 1 for row in own)
                steps.append((part, "".join(order), step, len(left), len(gone), redundant, alone, sum(row[2][0] == 1 for row in gone), sum(row[2][1] == 1 for row in gone)))
        out |= {(*step, total[step[1][step[2] - 1]]) for step in steps}
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    rows = [None, "", "one | two", "x\x1cy" * 3, "a\x0bb " * 150, "é" * 99 + "AB", "Word " * 50_000]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([150, 199, 200, 260]))]
        words[:9] = rng.choice([words[:9], ["LOUD"] * 9, ["#tag"] * 9])
        rows.append(" ".join(words))
    rows += rng.choices(rows, k=40)
    documents = [(None if k == 5 else (k * 37) % 199, text, rng.choice(["a", "b", None, ""])) for k, text in enumerate(rows)]
    labels = {doc_id: (rng.randrange(2), rng.randrange(2)) for doc_id, _, _ in documents if doc_id is not None and doc_id % 3}
    marks = [(doc_id, *own) for doc_id, own in labels.items()] + [(None, 1, 1), (documents[0][0], None, None)]
    found = filter_audit.audit_filters(
        spark, spark.createDataFrame([(*row, "own") for row in documents], "doc_id long, text string, source string, failed string"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    ).collect()
    assert len(found) == 3 * 600 and set(map(tuple, found)) == by_running(documents, labels)


def test_audit_of_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(spark, documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
