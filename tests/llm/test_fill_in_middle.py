"""Fill-in-the-middle texts against plain string slicing, on texts made up here."""

from __future__ import annotations

import hashlib
import random

from outagelens.llm.fill_in_middle import move_middles, restored_text


def by_slicing(doc_id, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_equal_slicing_and_texts_come_back(spark):
    rng = random.Random(3)
    texts = [None, "", "x", "é", "🙂🙂", "has <P> in it", "<P", ">S>", "<", "P>", "<M", ">", "\0\n", "a" * 300_000]
    texts += ["".join(rng.choice("ab<>PSM é漢🙂\n") for _ in range(rng.randint(0, 40))) for _ in range(600)]
    rows = [(None if k == 20 else k // 2 if k > 500 else k, t, "mine", "kept") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string, `odd.name` string")
    out = move_middles(docs).withColumn("back", restored_text())
    assert out.columns == ["doc_id", "text", "odd.name", "n", "form", "prefix_chars", "middle_chars", "output", "back"]
    got = out.collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_slicing(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_no_documents(spark):
    assert move_middles(spark.createDataFrame([], "doc_id long, text string")).withColumn("back", restored_text()).count() == 0
