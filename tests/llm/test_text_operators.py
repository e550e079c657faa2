"""Text operators against brute-force versions, on small rows made up here, odd ones included."""

from __future__ import annotations

import collections
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from outagelens.llm import boosted_trees, toxicity
from outagelens.llm.dart_minhash import near_duplicate_groups
from outagelens.llm.grid_order_join import near_duplicate_vectors
from outagelens.llm.host_rules import judge_by_host
from outagelens.llm.mixing import mix_sources, repeated, word_count
from outagelens.llm.packing import pack_pieces, plan_sequences, token_pieces
from outagelens.llm.page_wrappers import extract_articles, main_text
from outagelens.llm.passage_dedup import remove_repeated_passages
from outagelens.llm.queries import tokenizer_definition
from outagelens.llm.tokens import WordEncoder
from outagelens.llm.url_rules import judge_urls

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, source string, removed string, size string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Made-up texts: copies, near copies, nulls, blanks, one word, one very long text, and columns with taken names."""
    base = prose(1, 300)
    near = [*base[:100], "changed", *base[101:]]
    texts = [None, "", " \n ", "one", " ".join(base), " ".join(near), " ".join(base), " ".join(prose(2, 30_000)), "é ñ x\ty  z\n", "a b\nc d\na b"]
    return [(k, t, None if k % 4 == 0 else f"s{k % 3}", "x", "y") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_share_a_group(docs, none):
    groups = {r.doc_id: (r.group_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert {k: g for k, (g, _) in groups.items()} == {k: 4 if k in (4, 5, 6) else k for k in range(10)}
    assert all(kept == (k == g) for k, (g, kept) in groups.items())
    assert near_duplicate_groups(none).count() == 0


def test_chain_of_near_copies_is_one_group(spark):
    words, rows = prose(5, 400), []
    for k in range(40):  # neighbours are alike, the ends are not
        words = [*words[: k * 10], f"edit{k}", *words[k * 10 + 1 :]]
        rows.append((k, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).select("group_id").distinct().collect()
    assert [r.group_id for r in found] == [0]


def test_pasted_passage_stays_only_where_it_is_first(spark, docs, none):
    passage = " ".join(prose(9, 80))
    hosts = [" ".join(prose(k, 120)) for k in (20, 21, 22)]
    rows = [(k, f"{h} Ünd {passage} then {h[::-1]}") for k, h in enumerate(hosts)] + [(3, " ".join(prose(30, 200)))]
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0].text == rows[0][1] and out[3].text == rows[3][1]
    middle = " ".join(passage.split()[12:-12])
    for k in (1, 2):
        assert middle not in out[k].text and len(out[k].removed) == 1
        start, end = out[k].removed[0]
        assert rows[k][1][:start] + rows[k][1][end:] == out[k].text
        assert hosts[k] in out[k].text
    odd = {r.doc_id: r.text for r in remove_repeated_passages(docs).collect()}
    assert odd[0] is None and odd[9] == "a b\nc d\na b" and odd[6] == ""
    assert remove_repeated_passages(none).count() == 0


def test_repeated_lines_stay_only_where_they_are_first(spark):
    # Made-up texts that share a line of three words and one of twenty.
    short, long = "All rights reserved.", " ".join(prose(8, 20))
    rows = [(k, "\n".join([" ".join(prose(k + 40, 30)), short, " ".join(prose(k + 50, 9)), long, f"end {k}"])) for k in range(4)]
    out = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out[0].text == rows[0][1]
    for k in (1, 2, 3):
        assert out[k].text == rows[k][1].replace(short, "").replace(long, "") and len(out[k].removed) == 2


def test_phrases_from_different_places_are_no_passage(spark):
    # Made-up texts: the last one chains short lines that stand apart in the others.
    lines = [" ".join(prose(k + 70, 2)) for k in range(20)]
    rows = [(k, f"{' '.join(prose(k + 100, 15))}\n{line}\n{' '.join(prose(k + 130, 15))}") for k, line in enumerate(lines)] + [(20, "\n".join(lines))]
    out = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == dict(rows)


def test_text_statistics_and_host_verdicts(spark, docs, none):
    loop = "a b c d e f g h"
    extra = [(20, f"{loop} x {loop} y # {loop} b c", "bad", "", ""), (21, " ".join([loop] * 9), "bad", "", ""), (22, " ".join(prose(3, 50)), "good", "", "")]
    rows = docs.union(spark.createDataFrame(extra, DOCS))
    texts = {k: t or "" for k, t, *_ in odd_documents() + extra}
    for r in judge_by_host(rows).collect():
        text = texts[r.doc_id]
        w = re.findall(WORD, text)
        runs = collections.Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        covered = {j for k in range(len(w) - 7) if runs[tuple(w[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 20 or 100 * len(covered) > 30 * len(w))
        assert not (r.base_failed and r.kept)
    assert judge_by_host(none).count() == 0


def test_a_host_far_worse_than_the_rest_is_dropped(spark):
    # Made-up documents on hosts of very unequal size; "tiny" has one bad document, "spam" mostly bad ones.
    good, bad = " ".join(prose(8, 40)), "too short"
    hosts = {"large": (2000, 100), "small": (60, 3), "tiny": (1, 1), None: (20, 1), "spam": (80, 60)}
    rows = [(h, bad if k < failing else good) for h, (n, failing) in hosts.items() for k in range(n)]
    docs = spark.createDataFrame([(k, t, h) for k, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    out = judge_by_host(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(F.count_if("kept").alias("kept"), F.max("host_rate").alias("rate")).collect()
    assert {r.source: r.kept for r in out} == {"large": 1900, "small": 57, "tiny": 0, None: 19, "spam": 0}
    assert {r.source: r.rate for r in out}["tiny"] < 0.6  # one document alone doesn't settle a host's rate


def test_mix_reaches_targets(spark, docs, none):
    rows = [(k, " ".join(["w"] * (k % 50 + 1)), f"s{k % 4}" if k % 5 else None, "", "") for k in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), word_count(F.col("text"))).cache()
    sums = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    assert abs(sum(r.target for r in sums) - 1.5 * sum(r["size"] for r in sums)) < 1e-3
    assert all(r.target <= 2 * r["size"] + 1e-6 and abs(r.taken / r.target - 1) < 0.02 for r in sums)
    assert repeated(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(docs, word_count(F.col("text"))).count() == 10
    assert mix_sources(none, word_count(F.col("text"))).count() == 0


def test_words_encode_as_the_whole_text():
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    texts = [t or "" for _, t, *_ in odd_documents()] + ["a  b", " a", "a ", "a \nb", "a\n b", "it's\n's", "x<|endoftext|>y", "a\0b", "a “b” c d", "\x1cq"]
    whole = Tokenizer.from_str(definition)
    for text, ids in zip(texts, WordEncoder(definition)(texts), strict=True):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text[:40]


def test_packing_loses_nothing(docs, none):
    packed = pack_pieces(token_pieces(docs, tokenizer_definition())).collect()
    places, pieces = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for place in places.values():
        ends = np.cumsum([0] + [n for _, n in sorted(place)])
        assert [o for o, _ in sorted(place)] == ends[:-1].tolist() and ends[-1] <= 1024
    encode = WordEncoder(tokenizer_definition())
    for k, text, *_ in odd_documents():
        ids = np.append(next(encode([text])), 2).astype("<u4")
        at = 0
        for n, (piece, start, length, crc) in enumerate(sorted(pieces[k])):
            assert (piece, start) == (n, at) and crc == zlib.crc32(ids[at : at + length].tobytes())
            at += length
        assert at == len(ids)
    assert pack_pieces(token_pieces(none, tokenizer_definition())).count() == 0


def test_plan_is_near_the_least_number_of_sequences():
    rng = random.Random(3)
    counts = collections.Counter(min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    plan = plan_sequences(dict(counts), 1024)
    used = max(first + (b - a) // copies for _, a, b, copies, first, _ in plan) + 1
    assert used <= 1.01 * sum(k * n for k, n in counts.items()) / 1024 + 1


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[k % 12] + rng.normal(size=16) * 0.12).tolist() for k in range(900)]
    rows = [(k, v, k % 3) for k, v in enumerate(vectors)] + [(900, vectors[0], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, vectors[0], None), (904, [float("nan"), 1.0], 1), (905, [], 1)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    links, root = collections.Counter(), list(range(906))
    unit = np.array([*vectors, vectors[0]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([k % 3 for k in range(900)] + [0])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in np.argwhere(near).tolist():
        links[a] += 1
        root[max(top(a), top(b))] = min(top(a), top(b))
    assert found == {k: (links[k], top(k), top(k) == k) for k in range(906)}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("org", "/fr", "block")], "host string, path string, verdict string")
    urls = ["http://x.A.net/en/1?q", "http://a.net/de/", "http://a.net", "http://net.com/", "https://w.org/français", "ftp://org#/fr", None, "no scheme/net/", "http://anet/"]
    out = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in out] == ["a.net/en/", "net/", None, None, "org/fr", None, None, None, None]
    assert [r.verdict for r in out] == ["allow", "block", "allow", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (out[0].host, out[0].path, out[6].host, out[7].path) == ("x.a.net", "/en/1", "", "")


def test_listed_urls_are_blocked_in_any_spelling(spark):
    rules = spark.createDataFrame([("a.net", "/ok", "allow")], "host string, path string, verdict string")
    urls = ["http://www.B.org/x/", "https://b.org/x#top", "http://b.org/x?q=1", "http://b.org/xy", "http://a.net/ok", None, "http://c.org"]
    bad = spark.createDataFrame([(u,) for u in ("https://b.org/x", "http://a.net/ok", None, "http://unseen.org/")], "url string")
    out = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, blocked=bad).orderBy("page_id").collect()
    assert [r.verdict for r in out] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]


def test_article_text_without_template(spark):
    # Made-up pages; the second has no element that marks the article.
    marked = "<nav><p>Menu</nav><article><h1>T &amp; U</h1><p><b>one\n two<br><p>three</p><div class='comments'>no</div></article><footer>f</footer>"
    plain = "<div class=menu>m</div><div id=text><h2>Head</h2><p>{}</p><p>Same line</p></div><form>q</form><script>'</p>'</script>"
    rows = [(0, "http://a/1", marked), (1, "http://a/2", None), (2, None, ""), *[(k, f"http://b/{k}", plain.format(f"long text {k} " * 9)) for k in range(3, 10)]]
    out = {r.page_id: r for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out[0].text == "T & U\none two\nthree" and out[0].n_chars == len(out[0].text)
    assert out[1].text == out[2].text == ""
    assert out[4].text == " ".join(("long text 4 " * 9).split()) + "\nSame line"  # the heading is the same on all pages
    assert main_text("<div>" * 3000 + "deep") == "deep"


def test_deeply_nested_elements():
    # Made-up page: the article goes on after more nested elements than the tree keeps, with a menu among them.
    deep = "<div>" * 400 + "<p>deep</p>er<nav><div>menu</div></nav>" + "</div>" * 400
    assert main_text(f"<div><article><p>first</p>{deep}<p>last</p></article></div><p>outside</p>") == "first\ndeep\ner\nlast"
    assert main_text("<nav>" * 3000 + "menu" + "</nav>" * 3000 + "<p>text") == "text"


def test_template_texts_inside_marked_articles(spark):
    # Made-up pages of one host that repeats a heading and a long notice inside its articles; one page doesn't mark its article.
    notice = "Printed by leave of <a href=/>the Gazette</a>. " * 8
    page = "<article><h2>Our report</h2><p>text {0} of</p><p>the day</p><div class=legal>" + notice + "</div><h3>Day {1}</h3></article>"
    rows = [(k, f"http://c/{k}", page.format(k, k % 2)) for k in range(8)] + [(8, "http://c/8", "<div id=side>x</div><div id=story><p>" + "unmarked " * 99 + "</p></div>")]
    out = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {k: f"text {k} of\nthe day\nDay {k % 2}" for k in range(8)} | {8: " ".join(["unmarked"] * 99)}


def test_classes_and_quotes_that_only_look_like_marks():
    # Made-up pages: classes that name something else, an apostrophe in an unquoted value, and real marks.
    page = "<body><div class='{}'><article><p title=it's>Hello, don't stop.</p><p class=share-price>12</p><div class=comment-list>no</div></article></div>"
    for name in ("content no-sidebar", "with-sidebar", "sidebar", "related-work post-12"):
        assert main_text(page.format(name)) == "Hello, don't stop.\n12"
    assert main_text("<div class=site-nav>menu</div><div id=share-buttons>x</div><p>text</p>") == "text"


def test_headings_that_some_pages_share_are_text(spark):
    # Made-up pages of one host: six of forty end with the same heading, and all with the same notice.
    page = "<article><p>text {} </p>{}<div class=legal>All pages say this</div></article>"
    rows = [(k, f"http://f/{k}", page.format(k, "<h3>References</h3><ul><li>one</ul>" if k < 6 else "")) for k in range(40)]
    out = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {k: f"text {k}" + "\nReferences\none" * (k < 6) for k in range(40)}


def test_copies_of_a_page_are_no_template(spark):
    # Made-up hosts: one has copies of a single page, the other five different pages whose wrappers are alike.
    copy = "<div id=text><h2>Head</h2><p>" + "only text " * 9 + "</p></div><script>{}</script>"
    page = "<div id=text><h2>Head</h2><p>{0} text</p><p>more</p></div>"
    rows = [(k, f"http://d/{k}", copy.format(k)) for k in range(12)] + [(k, f"http://e/{k}", page.format(k)) for k in range(20, 25)]
    data = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {k: "Head\n" + " ".join(["only text"] * 9) for k in range(12)} | {k: f"{k} text\nmore" for k in range(20, 25)}
    for parts in (1, 6):
        assert {r.page_id: r.text for r in extract_articles(data.repartition(parts)).collect()} == want


def test_article_text_of_a_host_in_many_partitions(spark):
    # Made-up pages of one host without an element that marks the article; their wrappers meet in several small batches.
    page = "<div class=menu>m</div><div id=text><h2>Head</h2><p>{}</p></div>"
    rows = [(k, f"http://b/{k}", page.format(f"long text {k} " * 9)) for k in range(60)]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        out = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(12)).collect()
    finally:
        spark.conf.set(name, before)
    assert {r.page_id: r.text for r in out} == {k: " ".join((f"long text {k} " * 9).split()) for k in range(60)}


def test_classifiers_on_held_out_texts(spark):
    # Made-up labels: poor texts repeat a word, toxic ones hold one of three invented insults.
    rows = []
    for k in range(600):
        words = prose(k + 100, 80)
        bad, toxic = k % 3 == 0, k % 4 == 0
        words = [words[0]] * 80 if bad else words
        if toxic:
            words[40] = ("grubhead", "snotling", "mudface")[k % 3]
        rows.append((k, " ".join(words), int(not bad), int(toxic)))
    data = spark.createDataFrame([*rows, (600, None, None, None), (601, "", 1, 0)], "doc_id long, text string, quality int, toxic int")
    docs, labels = data.select("doc_id", "text"), data.where("doc_id < 400").select("doc_id", "quality", "toxic")
    trees, weights = boosted_trees.fit_quality(docs, labels), toxicity.fit_toxicity(docs, labels)
    scored = data.select("*", boosted_trees.quality_score(trees, F.col("text")).alias("q"), toxicity.toxicity_score(weights, F.col("text")).alias("t")).collect()
    assert len(scored) == 602 and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scored)
    held = [r for r in scored if 400 <= r.doc_id < 600]
    assert np.mean([(r.q >= 0.5) == (r.quality == 1) for r in held]) > 0.98
    assert np.mean([(r.t >= 0.5) == (r.toxic == 1) for r in held]) > 0.95


def test_verdicts_equal_reference_sql(spark, data_root):
    import duckdb

    from outagelens.llm.queries import URL_VERDICTS_SQL, url_verdicts

    db = duckdb.connect()
    db.execute(f"CREATE VIEW pages AS SELECT * FROM '{os.path.join(data_root, 'sf0.001')}/pages.parquet'")
    want = sorted(map(json.dumps, db.execute(URL_VERDICTS_SQL).fetchall()))
    assert sorted(json.dumps(list(r)) for r in url_verdicts(spark, f"{data_root}/sf0.001").collect()) == want
