"""The filter audit against filters applied one after another; documents are made up for the tests."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from staffbook.llm import filter_audit
from staffbook.llm.filter_audit import _word_counts


def fails(rows):
    """The names of the filters that each document fails, checked the slow way."""
    out = []
    for doc, _, text in rows:
        words = (text or "").encode().split()
        capitals = sum("A" <= c <= "Z" for c in text or "")
        copies = [r for r in rows if (r[2] or "") == (text or "") and r[0] is not None]
        found = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 3 * len(text or ""), "D": any(c in (text or "") for c in "#$%&*|"),
            "E": any(doc is None or r[0] < doc for r in copies),
        }
        out.append({name for name, failed in found.items() if failed})
    return out


def test_every_order_removes_what_the_filters_remove_in_turn(spark):
    draw = random.Random(3)
    texts = [None, "", "Ab cd#", " \t"] + [
        " ".join(draw.choice(["AB", "c|", "d", *map(str, range(k))]) for _ in range(n))
        for n in (150, 250, 400) for k in (30, 900)]
    rows = [(i, draw.choice(["x", "y", "", None]), draw.choice(texts)) for i in range(120)]
    rows += [(7, "x", rows[7][2]), (None, "x", rows[3][2]), (None, "y", "once")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 120, 2)] + [(4, 1, 1), (999, 1, 1)]
    documents = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").withColumn("mask", F.lit("x")).repartition(3)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    counts = filter_audit.count_masks(filter_audit.text_faults(documents), marks, F.coalesce("lang", F.lit("")))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(counts).collect()}

    failed = fails(rows)
    good, toxic = ({i for i, *label in labels if label[k] == 1} for k in (0, 1))
    expected, shapley = {}, {}
    for part in ("x", "y", ""):
        here = [(doc, bad) for (doc, lang, _), bad in zip(rows, failed) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone = [d for d, bad in left if name in bad]
                left = [(d, bad) for d, bad in left if name not in bad]
                every = sum(name in bad for _, bad in here)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), every - len(gone), sum(bad == {name} for _, bad in here),
                    sum(d in good for d in gone), sum(d in toxic for d in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_words_are_counted_across_blocks(monkeypatch):
    monkeypatch.setattr(filter_audit, "BLOCK", 3)
    assert _word_counts(b" ab  cdefg ab\x0b\xc2\xa0x \n") == (4, 3)


def test_no_documents_give_no_parts(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    marks = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert not filter_audit.audit_orders(filter_audit.count_masks(filter_audit.text_faults(documents), marks, F.lit("all"))).collect()
