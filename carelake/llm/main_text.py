"""Main text of web pages, chosen by boosted trees over the nodes of the page.

Every element gets features from its subtree (text, links, density), its depth, its siblings,
and how near an element with a telling tag or attribute word is above it. Boosted trees give the
probability that the element belongs to the article. A decoding over the whole tree then picks
the likeliest choice in which an article may start below any element, parts may be cut out of
it, and nothing inside a cut part comes back.

The trees are fitted on pages that this module writes itself, in the layouts in which articles,
menus, notices, adverts, forms and comments are commonly marked up.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: One attribute. A quote only opens a quoted value right after the equals sign, and one that is
#: never closed belongs to an unquoted value.
ATTRIBUTE = r"([^\s/>=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))?+)?+"
#: Comments, declarations and tags. Nothing is read twice: each runs to its end or to that of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/=]++|"
    + re.sub(r"\((?!\?)", "(?:", ATTRIBUTE)
    + r")*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTES = re.compile(ATTRIBUTE)
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript svg iframe object select textarea title".split())
RAW = {"script", "style", "textarea", "title"}
#: Elements that can stand in a head; any other one, or text, ends a head that was left open.
IN_HEAD = set("base basefont bgsound head link meta noframes noscript script style template title".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2"
    " h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = {"br", "td", "th", "img", "input", "button"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "div", "section", "main"}

#: Tags and attribute words whose distance above an element is a feature.
TAGS = "a article aside blockquote button div figure footer form h1 h2 header li main nav p section table ul".split()
TOKENS = (
    "ad ads advert article banner body bottom breadcrumb byline comment comments consent content cookie copyright entry"
    " footer form header login main masthead menu meta modal nav navbar navigation newsletter notice popup post promo"
    " related reply respond search share sidebar social sponsored story subscribe tags text toolbar top widget".split()
)
PLACES = {name: i for i, name in enumerate([f"<{t}>" for t in TAGS] + TOKENS)}


@dataclass
class Node:
    tag: str
    parent: int
    words: list[str] = field(default_factory=list)
    part: str = ""
    text: int = 0
    linked: int = 0
    stops: int = 0
    tags: int = 1
    paragraphs: int = 0
    children: int = 0
    place: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str | None]]]:
    """The elements of a page in order, and its text pieces as (element, text).

    A piece with text None is the edge of a block. Unclosed and misplaced tags are accepted, and
    text of hidden elements is left out. A head without an end tag ends where the body begins. A
    tag that is never closed by ``>`` takes up the rest of the page, as in browsers.
    """
    nodes, pieces, stack, at, hidden = [Node("html", -1)], [], [0], 0, 0
    # Where elements of each tag are open, as places in the stack.
    places: defaultdict[str, list[int]] = defaultdict(list)

    def nearest(tags: set[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def close(to: int):
        nonlocal hidden
        while len(stack) > to:
            node = stack.pop()
            places[nodes[node].tag].pop()
            hidden -= nodes[node].tag in HIDDEN
            if nodes[node].tag in BLOCKS:
                pieces.append((node, None))

    def add(text: str):
        if nodes[stack[-1]].tag == "head" and text.strip(" \t\n\f\r"):
            close(len(stack) - 1)
        if text and not hidden:
            pieces.append((stack[-1], html.unescape(text)))

    while found := MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if found[1]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag == "body" and places["head"]:
            close(places["head"][0])
        elif nodes[stack[-1]].tag == "head" and tag not in IN_HEAD:
            close(len(stack) - 1)
        ended = nearest(CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS else set()))
        if ended > nearest(SCOPES):
            close(ended)
        node = Node(tag, stack[-1])
        for name, *values in ATTRIBUTES.findall(found[3]):
            value = "".join(values).lower()
            if name.lower() == "data-part":
                node.part = value
            elif name.lower() in ("class", "id", "role"):
                node.words += re.findall("[a-z]+", value)
        nodes.append(node)
        if tag in BLOCKS or tag in SPACES:
            pieces.append((stack[-1], None if tag in BLOCKS else " "))
        if tag in EMPTY or found[3].endswith("/"):
            continue
        places[tag].append(len(stack))
        stack.append(len(nodes) - 1)
        hidden += tag in HIDDEN
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
    add(page[at:])
    return nodes, pieces


def features(nodes: list[Node], pieces: list[tuple[int, str | None]]) -> np.ndarray:
    """One row of numbers per element."""
    for node, text in pieces:
        if text:
            size = len(text) - text.count(" ")
            nodes[node].text += size
            nodes[node].stops += text.count(".") + text.count(",")
    near = np.zeros((len(nodes), len(PLACES)), np.float32)
    depth = np.zeros(len(nodes))
    for i, node in enumerate(nodes):
        if node.parent >= 0:
            up = near[node.parent]
            near[i] = up / (1 + up)
            depth[i] = depth[node.parent] + 1
            node.place = nodes[node.parent].children
            nodes[node.parent].children += 1
        for name in (f"<{node.tag}>", *node.words):
            if name in PLACES:
                near[i, PLACES[name]] = 1
    for node in reversed(nodes):
        node.linked = node.text if node.tag == "a" else node.linked
        if node.parent >= 0:
            up = nodes[node.parent]
            up.text += node.text
            up.linked += node.linked
            up.stops += node.stops
            up.tags += node.tags
            up.paragraphs += node.paragraphs + (node.tag == "p")
    total = max(1, nodes[0].text)
    own = [
        (
            np.log1p(n.text),
            n.linked / max(1, n.text),
            n.text / total,
            n.text / n.tags,
            n.stops / max(1, n.text),
            n.paragraphs,
            n.children,
            n.text / max(1, nodes[max(0, n.parent)].text),
            nodes[max(0, n.parent)].children,
            n.place / max(1, nodes[max(0, n.parent)].children),
        )
        for n in nodes
    ]
    return np.column_stack([np.array(own), depth, near])


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: per tree, each node's feature, threshold, children and value."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for t in range(len(self.feature)):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                lower = rows[each, self.feature[t, at]] <= self.threshold[t, at]
                at = np.where(lower, self.left[t, at], self.right[t, at])
            total += self.value[t, at]
        return 1 / (1 + np.exp(-2 * total))


def as_arrays(text: str, weights: list[float]) -> Trees:
    """Trees from a fitted model's own description of its rules."""
    trees: list[list[list[float]]] = []
    waiting: list[tuple[int, int]] = []
    for line in text.splitlines():
        rule = re.search(r"(If|Else) \(feature (\d+) (?:<=|>) (\S+)\)|Predict: (\S+)", line)
        if "Tree " in line:
            trees.append([])
            waiting = [(-1, 0)]
        elif rule and rule[1] != "Else":
            nodes, (parent, side) = trees[-1], waiting.pop()
            if parent >= 0:
                nodes[parent][2 + side] = len(nodes)
            here = len(nodes)
            if rule[1]:
                nodes.append([int(rule[2]), float(rule[3]), 0, 0, 0])
                waiting += [(here, 1), (here, 0)]
            else:
                nodes.append([0, np.inf, here, here, float(rule[4]) * weights[len(trees) - 1]])
    width = max(len(t) for t in trees)
    table = np.array([t + [[0, np.inf, 0, 0, 0]] * (width - len(t)) for t in trees], float)
    kinds = [np.int64, float, np.int64, np.int64, float]
    return Trees(*(table[:, :, i].astype(k) for i, k in enumerate(kinds)), depth=8)


def example_page(rng: random.Random) -> str:
    """A made-up page; ``data-part`` marks the article and everything cut out of it."""
    words = [rng.choice("the of and to a in is it for on with as at by".split()) for _ in range(30)]
    words += ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 9))) for _ in range(200)]

    def say(low: int, high: int) -> str:
        text = [rng.choice(words) + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(rng.randint(low, high))]
        return " ".join(text).capitalize() + rng.choice([".", ".", ""])

    def tagged(tag: str, *names: str) -> str:
        name = rng.choice(names)
        return f'<{tag} {rng.choice(["class", "id", "class"])}="{name}"' if name else f"<{tag}"

    def links(count: int) -> str:
        items = [f'<li><a href="/{i}">{say(1, 4)}</a></li>' for i in range(count)]
        return f"<ul>{''.join(items)}</ul>"

    def other(kind: str) -> str:
        if kind == "menu":
            start = rng.choice([tagged("nav", "", "nav", "menu"), tagged("div", "menu", "navbar", "navigation", "top nav")])
            body = links(rng.randint(2, 9))
        elif kind == "header":
            start = rng.choice([tagged("header", "", "masthead", "top"), tagged("div", "header", "site-header", "masthead")])
            body = f"<a href='/'>{say(1, 4)}</a>" + rng.choice(["", f"<p>{say(3, 12)}</p>", f"<h2>{say(1, 4)}</h2>"])
        elif kind == "footer":
            start = rng.choice([tagged("footer", "", "footer"), tagged("div", "footer", "bottom", "copyright")])
            body = f"&copy; {say(2, 25)}" + rng.choice(["", links(3), f"<p>{say(3, 20)}</p>"])
        elif kind == "advert":
            start = tagged(rng.choice(["div", "div", "aside", "p"]), "ad", "ads", "advert", "sponsored", "promo", "banner ad")
            body = rng.choice([say(3, 30), f"<p>{say(3, 40)}</p>", f"<a href='/x'>{say(3, 9)}</a>"])
        elif kind == "notice":
            start = tagged(rng.choice(["div", "section", "aside"]), "cookie", "cookie-notice", "consent", "notice", "popup", "modal")
            body = f"<p>{say(6, 50)}</p><button>{say(1, 2)}</button>"
        elif kind == "form":
            start = rng.choice(["<form", tagged("form", "newsletter", "search", "login"), tagged("div", "subscribe", "newsletter")])
            body = f"<label>{say(1, 9)}</label><input name='q'><button>{say(1, 2)}</button>" + rng.choice(["", f"<p>{say(3, 25)}</p>"])
        elif kind == "comments":
            start = tagged(rng.choice(["div", "section", "ol"]), "comments", "comment-list", "respond comments", "comments reply")
            one = lambda: f'<div class="comment"><b>{say(1, 2)}</b><p>{say(3, 60)}</p></div>'
            body = rng.choice(["", f"<h3>{say(1, 3)}</h3>"]) + "".join(
                rng.choice([one(), f"<li><p>{say(3, 60)}</p></li>", f"<p>{say(3, 50)}</p>"]) for _ in range(rng.randint(1, 6))
            )
        else:
            start = rng.choice([tagged("aside", "", "sidebar", "related"), tagged("div", "sidebar", "widget", "related", "share social")])
            body = rng.choice([links(4), f"<h3>{say(1, 4)}</h3>{links(3)}", f"<p>{say(5, 50)}</p>"])
        tag = re.match(r"<(\w+)", start)[1]
        return f'{start} data-part="other">{body}</{tag}>'

    def block() -> str:
        kinds = ["p"] * 9 + ["h2", "h3", "ul", "quote", "pre", "table", "open", "figure", "div"]
        kind = rng.choice(kinds)
        short = say(2, 9)
        return {
            "ul": f"<ul><li>{short}</li><li>{say(2, 25)}</li></ul>",
            "quote": f"<blockquote><p>{say(5, 50)}</p></blockquote>",
            "table": f"<table><tr><td>{short}</td><td>{say(1, 5)}</td></tr></table>",
            "open": f"<p><b>{say(5, 60)}<br>",
            "figure": f"<figure><img src='x'><figcaption>{short}</figcaption></figure>",
            "p": f"<p>{say(1, 120)} {rng.choice(['', f'<a href=/y>{short}</a> {say(1, 20)}'])}</p>",
        }.get(kind, f"<{kind}>{say(1, 9) if kind[0] == 'h' else say(5, 60)}</{kind}>")

    start = rng.choice(
        [tagged("article", "", "", "post", "story")] * 3
        + [tagged("main", "", "content"), tagged("div", "content", "post", "entry", "article body", "story text", "post-content")]
    )
    tag = re.match(r"<(\w+)", start)[1]
    parts = [f"<h1>{say(2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([0, 1, 2, 4, 8, 16])):
        parts.append(block())
        if rng.random() < 0.06:
            parts.append(other(rng.choice(["advert", "form", "side", "notice"])))
    if rng.random() < 0.15:
        parts.append(other("comments"))
    article = f'{start} data-part="main">{"".join(parts)}</{tag}>'
    chance = lambda kind, share: [other(kind)] if rng.random() < share else []
    before = chance("notice", 0.25) + chance("header", 0.5) + chance("menu", 0.8) + chance("advert", 0.6) + chance("side", 0.2)
    after = chance("comments", 0.4) + chance("side", 0.4) + chance("form", 0.25) + chance("advert", 0.3) + chance("footer", 0.85)
    for _ in range(rng.choice([0, 0, 1, 2])):
        article = f'{tagged("div", "", "wrapper", "container", "page", "row")}>{article}</div>'
    return f"<html><head><title>{say(2, 8)}</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def fit_trees(spark: SparkSession, pages: int = 700, seed: int = 11) -> Trees:
    """Boosted trees fitted on the elements of made-up pages."""
    rng, rows = random.Random(seed), []
    for _ in range(pages):
        nodes, pieces = parse(example_page(rng))
        parts: list[str] = []
        for node, row in zip(nodes, features(nodes, pieces), strict=True):
            parts.append(node.part or (parts[node.parent] if node.parent >= 0 else ""))
            if node.text:
                rows.append((float(parts[-1] == "main"), Vectors.dense(row)))
    table = spark.createDataFrame(rows, ["label", "features"]).coalesce(4)
    model = GBTClassifier(maxIter=20, maxDepth=5, stepSize=0.3, seed=seed, minInstancesPerNode=5).fit(table)
    return as_arrays(model.toDebugString, list(model.treeWeights))


ABOVE, INSIDE, CUT = 0, 1, 2


def decode(nodes: list[Node], chance: np.ndarray) -> np.ndarray:
    """Which elements belong to the article, by the likeliest consistent choice for the tree.

    Going down, elements are first above the article, then inside it, then cut out of it.
    """
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    yes, no = np.log(chance).tolist(), np.log(1 - chance).tolist()
    score = [[n, y, n] for y, n in zip(yes, no, strict=True)]
    for i in range(len(nodes) - 1, 0, -1):
        above, inside, cut = score[i]
        up = score[nodes[i].parent]
        up[ABOVE] += max(above, inside)
        up[INSIDE] += max(inside, cut)
        up[CUT] += cut
    state = [ABOVE if score[0][ABOVE] >= score[0][INSIDE] else INSIDE]
    for i in range(1, len(nodes)):
        up = state[nodes[i].parent]
        state.append(CUT if up == CUT else up if score[i][up] >= score[i][up + 1] else up + 1)
    return np.array(state) == INSIDE


def article_text(pieces: list[tuple[int, str | None]], chosen: np.ndarray) -> str:
    """The chosen elements' text: one line per block, with single spaces."""
    lines, line = [], []
    for node, text in [*pieces, (0, None)]:
        if text is None:
            if words := "".join(line).split():
                lines.append(" ".join(words))
            line = []
        elif chosen[node]:
            line.append(text)
    return "\n".join(lines)


def main_texts(pages: DataFrame, trees: Trees) -> DataFrame:
    """(page_id, url, text, n_chars) for every row; the text is empty if there is none.

    Null and empty pages give empty text. Text outside any article, and pages without markup,
    are judged like any other element. Repeated rows and null ids are kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def extract(batches):
        for batch in batches:
            for low in range(0, len(batch), 100):
                part = batch.slice(low, 100)
                parsed = [parse(page.as_py() or "") for page in part.column("html")]
                rows = [features(*page) for page in parsed]
                chances = np.split(shared.value.probabilities(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
                texts = [article_text(p, decode(n, c)) for (n, p), c in zip(parsed, chances, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())]
                    + [pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(pages: DataFrame) -> DataFrame:
    """Main texts of all pages with freshly fitted trees."""
    return main_texts(pages, fit_trees(pages.sparkSession))
