"""Main text of web pages, by wrappers inferred from the pages of each host.

A wrapper is a regular expression without unions over a host's markup: elements
nest, and each is required, optional or repeated; texts that differ between
pages become slots. Pages are folded into it one after another. The wrapper then
tells where the host keeps its articles and what belongs to its template.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outagelens.llm.storage import limit_batches, stored
from outagelens.llm.url_rules import url_host

#: Elements that never hold article text.
DROPPED = frozenset("nav footer aside form script style noscript template iframe button select textarea dialog menu svg canvas object head title".split())
RAW = frozenset("script style noscript template iframe textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: What a class, id or role names where it marks menus, adverts, notices, comments and the like.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices overlay pager "
    "pagination popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words after such a name that only say how the element looks or where it is.
HOLDERS = frozenset("area bar block body bottom box button buttons container content group icons inner item items left link links list outer panel right section top wrap wrapper".split())
#: Words before such a name that say what the element has or lacks, not what it is.
DESCRIBED = frozenset("has hide no non not with without".split())
#: Texts that stay the same on all pages of a host, and on so many different ones at least, are template text, inside articles as well.
TEMPLATE_PAGES = 5

#: Wrappers of one host are merged in so many tasks before the last one.
SHARES = 64

#: The text of elements nested deeper than this belongs to the element at this depth.
DEEPEST = 150

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)", re.S)
_END = {tag: re.compile(rf"</{tag}\s*>|\Z", re.I) for tag in RAW}
_ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NOT_LETTERS = re.compile(r"[^a-z]+")
_HIDDEN = re.compile(r"display\s*:\s*none", re.I)

# A node is [label, text or None, children]; the label is the tag with its marks, or "#" for text.


@lru_cache(maxsize=10_000)
def _label(tag: str, attributes: str) -> str:
    if not attributes:
        return tag
    names, off = [], ""
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "style" and _HIDDEN.search(value):
            off = "!"
        elif key in ("class", "id", "role", "itemprop"):
            names += [n for n in (_NOT_LETTERS.sub("-", x).strip("-") for x in value.split()) if n]
    return off + ".".join([tag, *dict.fromkeys(names)])


def parse(page: str) -> list:
    """The page as a tree; missing end tags are supplied, stray ones ignored."""
    root: list = ["", None, []]
    stack, at = [root], 0
    opened: dict[str, int] = {}

    def close(k: int) -> None:
        """Close the open elements from the k-th on."""
        for node in stack[k:]:
            opened[node[1]] -= 1
        if k >= DEEPEST and stack[k][1] not in INLINE:
            stack[k - 1][2].append(["div", "div", []])
        del stack[k:]

    while True:
        m = _TAG.search(page, at)
        text = page[at : m.start() if m else len(page)]
        if text and not text.isspace():
            stack[-1][2].append(["#", html.unescape(text), None])
        elif text:
            stack[-1][2].append(["#", " ", None])
        if not m:
            return root
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if opened.get(tag):
                close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][1] == tag))
            continue
        if tag not in INLINE:
            # A block ends an open paragraph; an item or cell ends the one before it.
            for k in range(len(stack) - 1, 0, -1):
                open_ = stack[k][1]
                if open_ == "p" or open_ == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    close(k)
                    break
                if open_ not in INLINE:
                    break
        node = [_label(tag, m[3]), tag, []]
        above = stack[-1][2]
        if len(stack) >= DEEPEST and tag not in VOID and not _dropped(node[0], any(n[0] and _holds_article(n[0]) for n in stack[:DEEPEST])):
            # Only a mark that a block begins goes into the tree; what the element holds goes to the one above.
            if tag not in INLINE:
                above.append(["div", "div", []])
            node[2] = above
        else:
            above.append(node)
        if tag in RAW:
            end = _END[tag].search(page, at)
            at = end.end()
        elif tag not in VOID and not m[3].endswith("/"):
            stack.append(node)
            opened[tag] = opened.get(tag, 0) + 1


def _named(mark: str) -> str:
    """What a class or id such as ``comment-list`` names, or nothing if it only describes, as ``no-sidebar`` does."""
    words = mark.split("-")
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return "" if DESCRIBED.intersection(words[:-1]) else words[-1]


@lru_cache(maxsize=10_000)
def _dropped(label: str, inside: bool) -> bool:
    """Whether an element is no article text by its name or marks; headers inside an article hold its title."""
    tag, *marks = label.split(".")
    if label[0] == "!" or tag in DROPPED or tag == "header" and not inside:
        return True
    return tag not in ("html", "body", "article", "main") and any(w in MARKED or w == "header" and not inside for w in map(_named, marks))


@lru_cache(maxsize=10_000)
def _holds_article(label: str) -> bool:
    tag, *marks = label.split(".")
    return tag in ("article", "main") or "articlebody" in marks or "main" in marks


# A wrapper node is [label, quantifier, children, text, pages, size]: quantifier "", "?", "+" or "*"; text is the key of
# a constant, or None for a slot; pages identifies up to TEMPLATE_PAGES different pages with the constant; size is the characters of text below it.


def _key(path: str, text: str) -> int:
    """Stands for a text at a place in the page; equal in all processes."""
    return int.from_bytes(blake2b(f"{path}\n{text}".encode("utf-8", "replace"), digest_size=8).digest())


def _fold(node: list, texts: list[int], inside: bool = False, path: str = "") -> list:
    """A page's tree as a wrapper of its blocks: neighbours of one kind become one repeated element.

    The keys of all blocks are added to ``texts``.
    """
    kids: list = []
    piece: list[str] = []

    def close() -> None:
        text = " ".join("".join(piece).split())
        if text:
            texts.append(_key(path, text))
            kids.append(["#", "", [], texts[-1], [], len(text)])
        piece.clear()

    def visit(node: list, inside: bool) -> None:
        for kid in node[2]:
            if kid[0] == "#":
                piece.append(kid[1])
            elif _dropped(kid[0], inside):
                continue
            elif kid[1] in INLINE:
                if kid[1] == "br":
                    piece.append(" ")
                visit(kid, inside or _holds_article(kid[0]))
            else:
                close()
                new = _fold(kid, texts, inside or _holds_article(kid[0]), f"{path}/{kid[0]}")
                if kids and kids[-1][0] == new[0]:
                    kids[-1] = _merge(kids[-1], new)
                    kids[-1][1] = "*" if kids[-1][1] in "?*" and kids[-1][1] else "+"
                else:
                    kids.append(new)

    visit(node, inside)
    close()
    return [node[0], "", kids, None, [], sum(k[5] for k in kids)]


def page_wrapper(page: str) -> list:
    """The wrapper of one page. Pages with the same texts count as one page."""
    texts: list[int] = []
    wrapper = _fold(parse(page), texts)
    number, nodes = [_key("", str(texts))], [wrapper]
    while nodes:
        node = nodes.pop()
        nodes += node[2]
        if node[3] is not None:
            node[4] = number
    return wrapper


def _merge(a: list, b: list) -> list:
    """Generalise two wrappers of the same element: what only one has becomes optional, texts that differ a slot."""
    many = "+" in a[1] + b[1] or "*" in a[1] + b[1]
    some = "?" in a[1] + b[1] or "*" in a[1] + b[1]
    kids, j = [], 0
    left, right = a[2], b[2]
    if [k[0] for k in left] == [k[0] for k in right]:
        kids = [_merge(x, y) for x, y in zip(left, right, strict=True)]
    else:
        for x in left:
            at = next((k for k in range(j, len(right)) if right[k][0] == x[0]), None)
            if at is None:
                kids.append(_optional(x))
            else:
                kids += [_optional(y) for y in right[j:at]]
                kids.append(_merge(x, right[at]))
                j = at + 1
        kids += [_optional(y) for y in right[j:]]
    text = a[3] if a[3] == b[3] else None
    pages = [] if text is None else a[4] if a[4] == b[4] else sorted({*a[4], *b[4]})[:TEMPLATE_PAGES]
    return [a[0], {(0, 0): "", (0, 1): "?", (1, 0): "+", (1, 1): "*"}[many, some], kids, text, pages, a[5] + b[5]]


def _optional(x: list) -> list:
    return [x[0], {"": "?", "+": "*"}.get(x[1], x[1]), *x[2:]]


def merge_wrappers(wrappers: Iterator[list]) -> list | None:
    """One wrapper that matches every page of all of them."""
    out = None
    for w in wrappers:
        out = w if out is None else _merge(out, w)
    return out


def article_rule(wrapper: list) -> dict:
    """Where the articles of a wrapper's pages are: a path of labels, and keys of the template texts to leave out.

    The path is for pages without an element that says it holds the article. It leads to the innermost
    element that has most of such pages' text.
    """

    def size(node: list) -> int:
        if not node[2]:
            return node[5]
        return 0 if node[0] and _holds_article(node[0]) else sum(map(size, node[2]))

    node, path = wrapper, [""]
    while node[2] and (total := size(node)):
        best = max(node[2], key=size)
        if size(best) < 0.7 * total or best[0] == "#" or best[0].split(".")[0] in ("p", "li"):
            break
        node, path = best, [*path, best[0]]
    template: list[int] = []

    def constant(n: list, always: bool) -> None:
        """Add texts that all pages have, or all that have an article. A heading that only some use is no template."""
        always = always and n[1] not in ("?", "*") or bool(n[0]) and _holds_article(n[0])
        if always and len(n[4]) >= TEMPLATE_PAGES:
            template.append(n[3])
        for k in n[2]:
            constant(k, always)

    constant(wrapper, True)
    return {"path": path, "template": template}


def main_text(page: str | None, rule: dict | None = None) -> str:
    """The article's text blocks, one a line; empty for a null page."""
    if not page:
        return ""
    labels, template = (rule or {}).get("path"), set((rule or {}).get("template", []))
    root = parse(page)
    blocks: list[str] = []
    piece: list[str] = []

    def close(path: str) -> None:
        text = " ".join("".join(piece).split())
        if text and not (template and _key(path, text) in template):
            blocks.append(text)
        piece.clear()

    def walk(node: list, inside: bool, path: str) -> None:
        """Add the blocks below an element that is at ``path``."""
        for kid in node[2]:
            if kid[0] == "#":
                piece.append(kid[1])
            elif _dropped(kid[0], inside):
                continue
            elif kid[1] in INLINE:
                if kid[1] == "br":
                    piece.append(" ")
                walk(kid, inside or _holds_article(kid[0]), path)
            else:
                close(path)
                below = f"{path}/{kid[0]}"
                walk(kid, inside or _holds_article(kid[0]), below)
                close(below)

    def articles(node: list, path: str, marked: bool = False) -> Iterator[tuple[list, str]]:
        """Elements that hold an article; with ``marked`` also those inside elements that their class or id would drop."""
        for kid in node[2] or ():
            if kid[0] == "#" or _dropped(kid[1] if marked else kid[0], False):
                continue
            below = path if kid[1] in INLINE else f"{path}/{kid[0]}"
            if _holds_article(kid[0]):
                inner = list(articles(kid, below, marked)) if not kid[0].startswith("article") else []
                yield from inner or [(kid, below)]
            else:
                yield from articles(kid, below, marked)

    found = list(articles(root, ""))
    if not found and labels:
        found = [(root, "")]
        for label in labels[1:]:
            found = [(k, f"{path}/{label}") for n, path in found for k in n[2] or () if k[0] == label]
    for node, path in found or [(root, "")]:
        walk(node, bool(found), path)
        close(path)
    if not blocks:  # an element's class can be misread, but not so that the page has no text
        for node, path in articles(root, "", marked=True):
            walk(node, True, path)
            close(path)
    return "\n".join(blocks)


def _infer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The wrapper of each host's pages in this partition."""
    found: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            if page:
                new = page_wrapper(page)
                found[host] = _merge(found[host], new) if host in found else new
    for host, wrapper in found.items():
        yield pd.DataFrame({"host": [host], "found": [json.dumps(wrapper)]})


def _merge_sorted(as_rules: bool):
    """One wrapper, or its rule, for each run of rows of one host. Only one wrapper is held at a time."""

    def row(host: str, wrapper: list) -> pd.DataFrame:
        return pd.DataFrame({"host": [host], "found": [json.dumps(article_rule(wrapper) if as_rules else wrapper)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        host, wrapper = None, None
        for batch in batches:
            for h, found in zip(batch["host"], batch["found"], strict=True):
                if wrapper is not None and h != host:
                    yield row(host, wrapper)
                    wrapper = None
                host, wrapper = h, merge_wrappers(w for w in (wrapper, json.loads(found)) if w is not None)
        if wrapper is not None:
            yield row(host, wrapper)

    return run


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rules = {r: json.loads(r) if r else None for r in batch["rule"].unique()}
        yield batch.drop(columns=["html", "rule"]).assign(text=[main_text(p, rules[r]) for p, r in zip(batch["html"], batch["rule"], strict=True)])


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col``, ``url_col``, ``text``, ``n_chars``.

    Pages of one host are folded into a wrapper where they are read; only wrappers, as large as the host's
    template, are then merged by host. Null and empty pages give an empty text, as do pages without an
    article. Pages without a host share one wrapper. Repeated rows are extracted one by one.
    """
    limit_batches(pages.sparkSession)
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    found = "host string, found string"
    parts = read.select("host", "html").mapInPandas(_infer, found)
    # A host on very many pages has a wrapper from every partition: shares of them are merged side by side first.
    shares = parts.repartition("host", F.pmod(F.xxhash64("found"), F.lit(SHARES))).sortWithinPartitions("host", "found").mapInPandas(_merge_sorted(False), found)
    merged = shares.repartition("host").sortWithinPartitions("host", "found").mapInPandas(_merge_sorted(True), found)
    rules = stored(merged.withColumnRenamed("found", "rule"), "wrappers")
    joined = read.join(rules, "host", "left").select("id", "url", "html", "rule")
    out = joined.mapInPandas(_extract, f"id {dict(read.dtypes)['id']}, url string, text string")
    return out.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
