"""Extracts the main text of web pages with a graphical model on the page's tree.

Each node of the tree, element or run of text, is content or not. Its tag, its
names and the look of its text speak for one or the other, and potentials
between parent and child let a node's surroundings speak too. One pass of
messages from the leaves up and one back down (sum-product) give every node's
exact probability of being content. The weights are fitted to labelled pages.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log1p

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .page_tree import Node, parse
from .tables import open_table


def _features(node: Node, parent_tag: str) -> list[str]:
    if node.text is None:
        return [f"tag:{node.tag}", *(f"name:{n}" for n in node.names)]
    n = len(node.text)
    linked = min(4, 4 * node.linked // n)
    return [
        f"length:{min(n, 400).bit_length()}", f"linked:{linked}", f"within:{parent_tag}",
        f"ends:{node.text[-1] in '.!?:;\"”»…'}", f"copyright:{'©' in node.text}",
    ]


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + log1p(exp(-abs(a - b)))


@dataclass
class TreeModel:
    """Weights of features, and potentials ``[kind][parent][child]`` for element (0) and text (1) children."""

    weights: dict[str, float] = field(default_factory=dict)
    potentials: list[list[list[float]]] = field(default_factory=lambda: [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)])

    def messages(self, nodes: list[Node], features: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Log-odds of content by node: from itself and below, sent to its parent, and from everywhere."""
        get = self.weights.get
        below = [sum(get(f, 0.0) for f in fs) for fs in features]
        sent = [0.0] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            p = self.potentials[nodes[i].text is not None]
            sent[i] = _log_sum(p[1][0], p[1][1] + below[i]) - _log_sum(p[0][0], p[0][1] + below[i])
            below[nodes[i].parent] += sent[i]
        total = below[:]
        for i in range(1, len(nodes)):
            p = self.potentials[nodes[i].text is not None]
            rest = total[nodes[i].parent] - sent[i]
            total[i] += _log_sum(p[0][1], p[1][1] + rest) - _log_sum(p[0][0], p[1][0] + rest)
        return below, sent, total

    def main_text(self, html: str) -> str:
        """The runs of text that are rather content than not, one per line."""
        nodes = parse(html)
        total = self.messages(nodes, [_features(n, nodes[n.parent].tag) for n in nodes])[2]
        return "\n".join(n.text for n, odds in zip(nodes, total) if n.text is not None and odds > 0)


def _probability(odds: float) -> float:
    return 1 / (1 + exp(-odds)) if odds > -700 else 0.0


def train(pages: list[tuple[list[Node], list[bool]]], passes: int = 5, rate: float = 0.2, decay: float = 1e-3) -> TreeModel:
    """Fit a model to trees whose nodes are labelled, by gradient steps on the likelihood of the labels."""
    model, squares, order = TreeModel(), {}, random.Random(3)
    data = [(nodes, labels, [_features(n, nodes[n.parent].tag) for n in nodes]) for nodes, labels in pages]

    def step(key, gradient: float) -> float:
        squares[key] = squares.get(key, 1e-4) + gradient * gradient
        return rate * gradient / squares[key] ** 0.5

    for _ in range(passes):
        order.shuffle(data)
        for nodes, labels, features in data:
            below, sent, total = model.messages(nodes, features)
            slopes: dict[str, float] = {}
            for fs, label, odds in zip(features, labels, total):
                for f in fs:
                    slopes[f] = slopes.get(f, 0.0) + label - _probability(odds)
            moves = [[[0.0, 0.0], [0.0, 0.0]] for _ in range(2)]
            for i in range(1, len(nodes)):
                kind, parent = int(nodes[i].text is not None), nodes[i].parent
                rest, p = total[parent] - sent[i], model.potentials[kind]
                joint = [[p[a][b] + a * rest + b * below[i] for b in range(2)] for a in range(2)]
                whole = _log_sum(_log_sum(*joint[0]), _log_sum(*joint[1]))
                for a in range(2):
                    for b in range(2):
                        moves[kind][a][b] -= exp(joint[a][b] - whole)
                moves[kind][labels[parent]][labels[i]] += 1
            for f, g in slopes.items():
                w = model.weights.get(f, 0.0)
                model.weights[f] = w + step(f, g - decay * w)
            for kind in range(2):
                for a in range(2):
                    for b in range(2):
                        model.potentials[kind][a][b] += step((kind, a, b), moves[kind][a][b])
    return model


# Names that sites give to the parts of their pages.
_CONTENT = ("article", "main", "div class='content'", "div id='main'", "div class='post-body'", "section class='entry'", "div class='story text'", "div")
_MENUS = ("nav", "div class='menu'", "div id='navigation'", "ul class='nav links'", "div class='breadcrumbs'", "div class='share social'", "div class='related posts'", "div class='tags'")
_SIDES = (
    "header", "div id='header'", "footer", "div class='footer'", "aside", "div class='sidebar'", "div class='widget'", "div class='ad'", "div class='advert'",
    "div class='ads sponsored'", "div class='promo banner'", "div class='cookie notice'", "div class='consent'", "div class='notice alert'", "div class='popup modal'",
    "form", "form class='search'", "div class='newsletter subscribe'", "div class='login'",
)
_COMMENTS = ("div class='comments'", "section id='comments'", "div class='comment reply'", "ol class='comment list'", "div class='discussion responses'")


def labelled_pages(n: int = 500, seed: int = 5) -> list[tuple[str, str]]:
    """Made-up pages of many layouts and the main text of each; elements of content carry ``data-main``."""
    r = random.Random(seed)

    def words(a: int, b: int) -> str:
        return " ".join("".join(r.choices("abcdefghilmnoprstuvwéüñ", k=r.randint(1, 10))) for _ in range(r.randint(a, b)))

    def sentences(n: int) -> str:
        return " ".join(words(1, 16).capitalize() + r.choice(".....!?") for _ in range(n))

    def element(kind: str, inner: str, mark: str = "") -> str:
        return f"<{kind}{mark}>{inner}</{kind.split()[0]}>"

    def other() -> str:
        which = r.random()
        if which < 0.35:
            links = [f"<a href='/{i}'>{words(1, 3)}</a>" for i in range(r.randint(2, 8))]
            return element(r.choice(_MENUS), r.choice(["<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>", " | ".join(links)]))
        if which < 0.8:
            text = r.choice(["&copy; ", "", "", ""]) + r.choice([words(1, 6), sentences(1), sentences(r.randint(1, 4))])
            return element(r.choice(_SIDES), r.choice([text, f"<p>{text}</p>", f"<h3>{words(1, 3)}</h3><p>{text}</p>", f"<div>{text}</div><input>"]))
        return element(r.choice(_COMMENTS), f"<h3>{words(1, 3)}</h3>" + "".join(f"<div><b>{words(1, 2)}</b><p>{sentences(r.randint(1, 4))}</p></div>" for _ in range(r.randint(1, 4))))

    pages = []
    for _ in range(n):
        main, parts, mark = [], [], " data-main"

        def say(text: str) -> str:
            main.append(text)
            return text

        if r.random() < 0.9:
            parts.append(f"<h1{mark}>{say(words(1, 12))}</h1>")
        for _ in range(r.randint(1, 12)):
            kind = r.random()
            if kind < 0.75:
                parts.append(f"<p{mark}>{r.choice(['', '', '<b>'])}{say(r.choice([sentences(r.randint(1, 8)), words(1, 40)]))}" + r.choice(["</p>", "</p>", "<br>"]))
            elif kind < 0.8:
                parts.append(f"<h2{mark}>{say(words(1, 6))}</h2>")
            elif kind < 0.88:
                items = "".join(f"<li{mark}>{say(words(1, 12))}</li>" for _ in range(r.randint(2, 6)))
                parts.append(f"<ul{mark}>{items}</ul>")
            elif kind < 0.94:
                parts.append(element(r.choice(["blockquote", "pre", "figcaption"]), say(sentences(1)), mark))
            elif kind < 0.97:
                parts.append(f"<table{mark}><tr{mark}><td{mark}>{say(words(1, 4))}</td><td{mark}>{say(words(1, 4))}</td></tr></table>")
            else:
                parts.append(other())
        content = element(r.choice(_CONTENT), "".join(parts), mark)
        body = "".join(other() for _ in range(r.randint(0, 4))) + content + "".join(other() for _ in range(r.randint(0, 4)))
        for _ in range(r.randint(0, 2)):
            body = element(r.choice(["div", "div class='page'", "div id='wrapper'", "div class='container'"]), body, mark)
        pages.append((f"<html{mark}><head><title>{words(1, 5)}</title></head><body{mark}>{body}</body></html>", "\n".join(main)))
    return pages


def labelled_trees(pages: list[tuple[str, str]]) -> list[tuple[list[Node], list[bool]]]:
    """Each page's nodes and whether they belong to the main text; runs of text go with their element."""
    out = []
    for html, _ in pages:
        nodes = parse(html)
        labels = [True]
        for n in nodes[1:]:
            labels.append("data-main" in n.attributes if n.text is None else labels[n.parent])
        out.append((nodes, labels))
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and ``n_chars`` of every row.

    A page without html, or without content, has an empty text. Repeated rows
    are each extracted. Other columns are ignored.
    """
    model = train(labelled_trees(labelled_pages()))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(h) for h in batch.column(2).fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(open_table(spark, folder, "pages"))
