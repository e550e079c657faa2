"""Licence labels against plain Python sets, on sentences made up here."""

from __future__ import annotations

import math
import random
import re

from outagelens.llm.license_scan import CONTAINMENT, PHRASES, TEMPLATES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text))


def by_sets(text: str | None) -> tuple:
    found = words(text or "")
    starts, base, labels, score = [], set(), set(), 0.0
    for label, phrase in PHRASES:
        p = phrase.split()
        at = [k for k in range(len(found)) if found[k : k + len(p)] == p]
        starts += at
        base |= {label} if at else set()
    for block in re.split(r"(?<=[.!?])[ \t\n\r\v\f]+|\n[ \t\r]*\n", text or ""):
        for label, template in TEMPLATES:
            want = set(words(template))
            shared = len(want & set(words(block)))
            if shared >= math.ceil(CONTAINMENT * len(want) - 1e-9):
                labels.add(label)
                score = max(score, shared / len(want))
    return (
        len(found), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if base else score,
    )


def test_labels_equal_those_of_plain_sets(spark):
    rng = random.Random(5)
    vocabulary = sorted({w for _, t in TEMPLATES for w in t.replace(",", "").split()}) + ["ünd", "x"]
    texts = [None, "", " \n", ".", "CC BY", "cc\nby cc by.", "All rights. Reserved", "a general public license b " * 3]
    texts += [f"Intro. {t} and more.\n\nEnd" for _, t in TEMPLATES]
    for _ in range(500):
        kept = rng.choice(TEMPLATES)[1].split()
        for _ in range(rng.randint(0, 3)):
            kept[rng.randrange(len(kept))] = rng.choice(vocabulary)
        rng.shuffle(kept)
        noise = [rng.choice(vocabulary) + rng.choice(["", "", "", ". ", "!\n", "\n", "\n\n"]) for _ in range(rng.randint(0, 40))]
        texts.append(" ".join([*noise[:9], *kept, *noise[9:]]))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(60_000)))
    rows = [(k % 400, t, "kept out") for k, t in enumerate(texts)]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, labels string")).collect()
    assert [tuple(r) for r in got] == [(k, *by_sets(t)) for k, t, _ in rows]
    assert {label for r in got for label in r.labels.split(",")} > {label for label, _ in TEMPLATES}


def test_no_documents_and_no_templates(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(none).count() == 0
    some = spark.createDataFrame([(1, "cc by")], "doc_id long, text string")
    assert scan_licenses(some, templates=()).first().labels == "cc-by"
