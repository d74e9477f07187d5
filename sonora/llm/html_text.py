"""Main text of web pages, by boosted trees over the nodes of the page.

A page is read into a tree of its block elements. Gradient-boosted trees score
each node by its size, links, attribute words, depth and siblings: does it
hold main text? Decoding picks the most likely answers that fit together, in
which no node holds main text unless its parent does.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField

from sonora.llm.words import map_texts
from sonora.session import materialize, scratch_path

TRAINING_PAGES = 500
TREES, TREE_DEPTH = 8, 4

#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style title template iframe svg math object canvas audio video select button textarea noscript datalist".split())
#: Elements that can stand in the head of a page; anything else ends it.
_IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_KINDS = {
    0: "body div section article main nav aside footer header form dialog fieldset figure details center hgroup search menu address",
    1: "p blockquote pre figcaption summary legend",
    2: "h1 h2 h3 h4 h5 h6",
    3: "li dt dd",
    4: "ul ol dl",
    5: "table thead tbody tfoot tr td th caption",
}
BLOCKS = {tag: kind for kind, tags in _KINDS.items() for tag in tags.split()}
#: What an opening tag ends when it is still open, besides a paragraph.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_SCOPES = frozenset("body div section article main nav aside footer header form ul ol dl table".split())

#: Words in tag names, classes, ids and roles that speak for and against main text.
MAIN_WORDS = frozenset("article main content post entry story body text blog prose page".split())
OTHER_WORDS = frozenset(
    "nav navigation navbar menu footer header masthead aside sidebar side widget ad ads advert advertisement banner sponsor sponsored promo "
    "cookie consent notice alert popup modal dialog newsletter subscribe signup login form search comment comments discussion disqus reply "
    "replies reader respond related recommended share sharing social breadcrumb breadcrumbs pagination pager tags copyright legal toolbar "
    "complementary contentinfo".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+)>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_STOPS = re.compile(r"[.,;:!?]")


class Page:
    """Block elements of a page in page order, and the blocks of text."""

    def __init__(self, source: str) -> None:
        self.tag, self.parent, self.depth = ["body"], [-1], [0]
        self.for_main, self.against = [0], [0]
        self.inline = [0]
        self.linked = [0]
        self.blocks: list[tuple[int, str]] = []
        self._read(source)

    def _read(self, source: str) -> None:
        open_nodes = [0]
        pieces: list[str] = []
        links = hidden = hidden_from = at = 0
        in_head = False

        def text(piece: str) -> None:
            nonlocal hidden, in_head
            if in_head and piece and not piece.isspace():
                hidden, in_head = 0, False
            if piece and not hidden:
                pieces.append(piece)
                if links:
                    self.linked[open_nodes[-1]] += len(piece)

        def end_block() -> None:
            if pieces:
                joined = " ".join(html.unescape("".join(pieces)).split())
                if joined:
                    self.blocks.append((open_nodes[-1], joined))
                pieces.clear()

        def close(names: Sequence[str], within: frozenset) -> None:
            nonlocal hidden
            for i in range(len(open_nodes) - 1, 0, -1):
                tag = self.tag[open_nodes[i]]
                if tag in names:
                    end_block()
                    del open_nodes[i:]
                    if len(open_nodes) < hidden_from:  # a hidden element left open ends with its block
                        hidden = 0
                    return
                if tag in within:
                    return

        while m := _TOKEN.search(source, at):
            text(source[at : m.start()])
            at = m.end()
            if not (name := m[2]):
                continue
            name = name.lower()
            if in_head and (name == "head" if m[1] else name not in _IN_HEAD):
                hidden, in_head = int(bool(m[1])), False
            if name in HIDDEN:
                if m[1]:
                    hidden = max(hidden - 1, 0)
                elif name in _RAW:
                    end = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                elif not m[3].endswith("/"):
                    hidden_from = hidden_from if hidden else len(open_nodes)
                    hidden += 1
                    in_head = in_head or name == "head"
            elif name == "a":
                links = 0 if m[1] else 1
            elif name == "br":
                text(" ")
            elif name == "hr":
                end_block()
            elif name == "body":
                hidden = 0
            elif name not in BLOCKS:
                self.inline[open_nodes[-1]] += not m[1]
            elif m[1]:
                close((name,), frozenset())
            else:
                close(("p",), _SCOPES)
                if name in _ENDS:
                    close(_ENDS[name], _SCOPES)
                end_block()
                names = " ".join("".join(x) for x in _NAMES.findall(m[3])) if m[3] else ""
                words = {name, *_WORDS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())} if names else {name}
                self.tag.append(name)
                self.parent.append(open_nodes[-1])
                self.depth.append(len(open_nodes))
                self.for_main.append(len(words & MAIN_WORDS))
                self.against.append(len(words & OTHER_WORDS))
                self.inline.append(0)
                self.linked.append(0)
                open_nodes.append(len(self.tag) - 1)
        text(source[at:])
        end_block()

    def features(self) -> np.ndarray:
        """One row per node."""
        n = len(self.tag)
        chars, stops = [0] * n, [0] * n
        for node, block in self.blocks:
            chars[node] += len(block)
            stops[node] += len(_STOPS.findall(block))
        linked, size, children = list(self.linked), [1 + x for x in self.inline], [0] * n
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            chars[p] += chars[i]
            stops[p] += stops[i]
            linked[p] += linked[i]
            size[p] += size[i]
            children[p] += 1
        rows, seen, above, last = [], [0] * n, [(0, 0)] * n, [0] * n
        for i in range(n):
            p = max(self.parent[i], 0)
            good, bad = above[p] if i else (0, 0)
            above[i] = (good + self.for_main[i], bad + self.against[i])
            rows.append(
                (
                    self.depth[i],
                    math.log1p(chars[i]),
                    linked[i] / (chars[i] + 1),
                    math.log1p(size[i]),
                    chars[i] / size[i],
                    self.for_main[i],
                    self.against[i],
                    min(good, 3),
                    min(bad, 3),
                    chars[i] / (chars[p] + 1),
                    children[p],
                    seen[p] / max(children[p], 1),
                    math.log1p(last[p]),
                    stops[i] / (chars[i] + 1),
                    chars[i] / (chars[0] + 1),
                    BLOCKS[self.tag[i]],
                )
            )
            if i:
                seen[p] += 1
                last[p] = chars[i]
        return np.array(rows, float)

    def main_text(self, scores: np.ndarray) -> str:
        """The blocks of the nodes that hold main text.

        ``scores`` are the nodes' log-odds. A node's worth is its own score
        and the positive worth of its children, since they count only if the
        node does; from the root down, nodes of positive worth are taken.
        """
        worth = scores.tolist()
        for i in range(len(worth) - 1, 0, -1):
            worth[self.parent[i]] += max(worth[i], 0.0)
        taken = [True] * len(worth)
        for i in range(1, len(worth)):
            taken[i] = taken[self.parent[i]] and worth[i] > 0
        return "\n".join(block for node, block in self.blocks if taken[node])


_MARK = "\u2063"


def training_page(rng: random.Random) -> str:
    """An invented page in which every word of the main text has a mark."""

    def words(low: int, high: int, mark: str = "") -> str:
        letters = "abcdefghijklmnoprstuvw"
        made = [mark + "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(["", "", "", "", ",", "."]) for w in made) + rng.choice([".", ".", ""])

    def box(tags: str, names: str, inside: str) -> str:
        tag = rng.choice(tags.split())
        name = rng.choice(names.split())
        kind = rng.choice(["class", "class", "id", "role"])
        return f"<{tag}>{inside}</{tag}>" if tag not in ("div", "section", "ul", "p") and rng.random() < 0.6 else f'<{tag} {kind}="{name}">{inside}</{tag}>'

    def links(low: int, high: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{words(1, 4)}</a></li>' for _ in range(rng.randint(low, high))) + "</ul>"

    def prose(mark: str = "", most: int = 90) -> str:
        return f"<p>{words(1, rng.choice([2, 12, most]), mark)}</p>"

    other = [
        lambda: box("nav div", "menu nav main-menu navbar breadcrumbs", links(2, 9)),
        lambda: box("div aside", "ad ads advert banner sponsored promo", rng.choice([words(3, 40), prose(), f'<a href="/">{words(2, 9)}</a>'])),
        lambda: box("aside div", "sidebar widget related side-bar", f"<h3>{words(1, 4)}</h3>" + rng.choice([links(2, 8), prose(), prose() + links(1, 4)])),
        lambda: box("div section", "cookie-notice consent alert notice popup", prose(most=40) + "<button>ok</button>"),
        lambda: box("form div", "newsletter login search-form subscribe signup", f"<label>{words(1, 6)}</label><input type=text>" + rng.choice(["", prose(most=20)])),
        lambda: box("section div", "comments comment-list discussion reader-comments replies", f"<h3>{words(1, 3)}</h3>" + "".join(f'<div class="comment">{prose()}</div>' for _ in range(rng.randint(1, 6)))),
        lambda: box("div", "share social tags pagination toolbar", rng.choice([links(1, 5), words(1, 8)])),
    ]
    inside = [f"<h1>{words(1, 10, _MARK)}</h1>"] * (rng.random() < 0.8)
    for _ in range(rng.choice([0, 1, 3, 8, 20])):
        inside.append(
            rng.choices(
                [
                    lambda: prose(_MARK),
                    lambda: f"<h2>{words(1, 6, _MARK)}</h2>",
                    lambda: "<ul>" + "".join(f"<li>{words(1, 20, _MARK)}</li>" for _ in range(rng.randint(1, 6))) + "</ul>",
                    lambda: f"<blockquote>{prose(_MARK)}</blockquote>",
                    lambda: f'<p>{words(2, 20, _MARK)} <a href="/">{words(1, 4, _MARK)}</a> {words(1, 20, _MARK)}</p>',
                    lambda: "<table>" + "".join(f"<tr><td>{words(1, 3, _MARK)}</td><td>{words(1, 3, _MARK)}</td></tr>" for _ in range(3)) + "</table>",
                    lambda: f"<div>{words(1, 60, _MARK)}</div>",
                    rng.choice(other),
                ],
                [14, 2, 1, 1, 2, 0.5, 1, 1],
            )[0]()
        )
    inside.append(prose(_MARK))
    article = box("article article main div div section", "content article post entry-content story main-text post-body article-body", "".join(inside))
    if rng.random() < 0.4:
        article = box("main div", "main content wrapper container page", article + rng.choice(other)() * rng.randint(0, 1))
    before = [rng.choice(other)() for _ in range(rng.randint(0, 3))]
    if rng.random() < 0.6:
        before.insert(0, box("header div", "header masthead top site-header", f"<h2>{words(1, 5)}</h2>" + links(0, 6)))
    after = [rng.choice(other)() for _ in range(rng.randint(0, 3))]
    if rng.random() < 0.8:
        after.append(box("footer footer div", "footer copyright site-footer", rng.choice([words(2, 40), prose(), links(2, 8)])))
    page = "".join([*before, article, *after])
    return f"<html><body>{page}</body></html>" if rng.random() < 0.7 else f'<body><div id="wrapper">{page}</div></body>'


class BoostedTrees:
    """Trees of a fitted model as arrays, evaluated for many rows at once."""

    def __init__(self, nodes: DataFrame, weights: Sequence[float]) -> None:
        rows = nodes.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
        sizes = np.bincount([r.treeID for r in rows])
        self.root = np.cumsum(sizes) - sizes
        first = self.root[[r.treeID for r in rows]]
        at = np.arange(len(rows))
        self.left = np.where([r.leftChild >= 0 for r in rows], first + [r.leftChild for r in rows], at)
        self.right = np.where([r.rightChild >= 0 for r in rows], first + [r.rightChild for r in rows], at)
        self.feature = np.array([max(r.split.featureIndex, 0) for r in rows])
        self.most = np.array([[*r.split.leftCategoriesOrThreshold, np.inf][0] for r in rows])
        self.value = np.array([r.prediction for r in rows])
        self.weights = np.array(weights)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, row = np.zeros(len(x)), np.arange(len(x))
        for root, weight in zip(self.root, self.weights):
            node = np.full(len(x), root)
            for _ in range(TREE_DEPTH):
                node = np.where(x[row, self.feature[node]] <= self.most[node], self.left[node], self.right[node])
            total += weight * self.value[node]
        return 2 * total


def fit_node_model(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 42) -> BoostedTrees:
    """Train on the nodes of invented pages, whose main text is known."""
    rng = random.Random(seed)
    rows = []
    for _ in range(pages):
        page = Page(training_page(rng))
        holds = [False] * len(page.tag)
        for node, block in page.blocks:
            holds[node] |= _MARK in block
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parent[i]] |= holds[i]
        rows.append(np.column_stack([holds, page.features()]))
    table = pd.DataFrame(np.concatenate(rows)).add_prefix("x").rename(columns={"x0": "label"})
    features = VectorAssembler(inputCols=[*table.columns[1:]], outputCol="features")
    examples = features.transform(materialize(spark.createDataFrame(table).coalesce(1), "nodes")).select("label", "features")
    model = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=seed).fit(examples)
    path = scratch_path(spark, "page-nodes")
    model.save(path)
    return BoostedTrees(spark.read.parquet(f"{path}/data"), model.treeWeights)


def extract_main_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns of ``pages``) and ``text``, the page's main text.

    White space inside a block becomes one space, and blocks are joined by
    line breaks in page order. Null and empty pages, and pages without main
    text, give an empty text.
    """

    def compute(sources: list[bytes]) -> dict:
        read = [Page(s.decode("utf-8", "replace")) for s in sources]
        features = [p.features() for p in read]
        scores = np.split(model.log_odds(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
        return {"text": pa.array([p.main_text(s) for p, s in zip(read, scores)], pa.string())}

    return map_texts(pages, compute, [StructField("text", StringType())], html_col, keep)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    found = extract_main_text(pages, fit_node_model(spark), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
