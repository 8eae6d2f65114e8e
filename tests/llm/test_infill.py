"""Fill-in-the-middle outputs against a direct computation, over texts made up for the test."""

from __future__ import annotations

import hashlib
import re

from recspark.llm import infill

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
TEXTS = ["", None, "a", "two words", "é東京😀 x\n\ny", "holds <M> itself", "<P", "P>", "word " * 9000, "x" * 30_000, "1,2;3" * 11]
SCHEMA = "doc_id bigint, text string, form string, n string, piece string"


def direct(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        form, sizes, output = "plain", (None, None), text
    elif h[3] % 100 < 20:
        form, sizes, output = "spm", (len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, sizes, output = "psm", (len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, form, len(units), *sizes), output


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_outputs_and_restored_texts(spark):
    ids = [*range(150), None, 7, 7]
    rows = [(i, TEXTS[(i or 0) % len(TEXTS)], "f", "n", "p") for i in ids] + [(7, "another text with this id", "f", "n", "p")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = [(*counts, sha(output), sha(text)) for (i, text, *_) in rows for counts, output in [direct(i, text)]]
    found = [tuple(r) for r in infill.fill_in_middle(df).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {r[1] for r in found} == {"plain", "psm", "spm"}
    texts = [(r.doc_id, r.form, r.text) for r in infill.joined_texts(infill.cut_documents(df)).collect()]
    outputs = [(i, counts[1], output) for (i, text, *_) in rows for counts, output in [direct(i, text)]]
    assert sorted(texts, key=repr) == sorted(outputs, key=repr)
    assert infill.fill_in_middle(df.limit(0)).count() == 0


def test_a_document_of_several_million_characters(spark):
    text = "some words, é and 東 " * 200_000
    [row] = infill.fill_in_middle(spark.createDataFrame([(3, text)], "doc_id bigint, text string")).collect()
    counts, output = direct(3, text)
    assert tuple(row) == (*counts, sha(output), sha(text))
