"""Conversation trees, source divergence and vector links against plain recomputations, on rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickledger.llm import conversation_tree, embedding_links, source_divergence


def test_conversation_tree(spark):
    r = random.Random(3)
    rows = [(c, t, r.choice(["a", "b", None]), r.choice(["x", "yé", "", None]), 1) for c in range(60) for t in range(r.choice([1, 3, 9, 18]))]
    rows += [(100 + c, t, "a", "same", 1) for c in range(30) for t in range(20)] + [(7, None, "a", "first", 1), (None, 1, "a", "lost", 1), (5, 0, "a", "x", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    quiet = spark.createDataFrame([(500,), (3,), (None,)], "conv_id long")
    own = defaultdict(list, {500: []})
    for c, t, role, text, _ in rows:
        own[c].append((t is not None, t or 0, role or "", text or ""))
    own.pop(None)
    members, children = defaultdict(list), defaultdict(list)
    talks = {c: tuple(x[2:] for x in sorted(v)) for c, v in own.items()}
    for c, talk in talks.items():
        for k in range(len(talk) + 1):
            members[talk[:k]].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, expected = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        m = sorted(members[node])
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(node[-1][1]) * (len(m) - 1) if node else 0)
        ends = hashlib.sha256(",".join(str(c) for c in m if len(talks[c]) == len(node)).encode()).hexdigest()
        expected[m[0], len(node)] = (min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node], ends)
    found = conversation_tree.prefix_tree(turns, quiet).collect()
    assert {(x.conv_id, x.depth): tuple(x)[2:] for x in found} == expected and len(found) == len(expected)
    assert conversation_tree.prefix_tree(turns.limit(0)).count() == 0


def test_source_divergence(spark):
    r = random.Random(5)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)] + ["é", "ÉA"]
    rows = [(r.choice(["en", "de", None]), r.choice(["s", "t", "ü", None]), " 1,".join(r.choices(words, range(1, 153), k=r.randrange(60))).upper(), 1) for _ in range(300)]
    rows += [("xx", "s", None, 1), ("xx", "t", "rare", 1), ("en", "s", "wab " * 5000, 1)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term int")
    counts, docs_with = defaultdict(Counter), defaultdict(Counter)
    fold = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
    for lang, source, text, _ in rows:
        found = Counter(w.translate(fold) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        counts[lang or "", source or ""].update(found)
        docs_with[lang or ""].update(found.keys())
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    expected = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs_with[lang].items() if n >= 10]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        share = {}
        for name, c in [*groups.items(), ("all of them", sum(groups.values(), Counter()))]:
            total = sum(c[t] for t in kept) + 2 * len(kept)
            share[name] = {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}
        whole = share.pop("all of them")
        for s, p in share.items():
            pairs = sorted((-sum(gap(p[t], q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s)
            terms = sorted((-gap(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t])[:10]
            expected |= {(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found)}
    found = source_divergence.source_divergence(docs).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL", 40)
    monkeypatch.setattr(embedding_links, "BLOCK", 64)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((60, 16))
    vectors = np.concatenate([centres[draw.integers(0, 60, 900)] + 0.17 * draw.standard_normal((900, 16)), np.repeat(centres[:1], 150, 0)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] + [1.0] * 15, 1), (2003, [None] * 16, 1), (2004, [], 1), (2005, [1.0, 2.0], 1), (None, rows[0][1], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, node int")
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    found = embedding_links.link_vectors(table).collect()
    got = {r.vec_id: r for r in found}
    assert len(found) == len(rows) + len(odd)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(2000, 2006)) and got[None].n_links == 0
    n = linked.sum(1) - 1
    mine = np.array([got[i].n_links for i in range(len(rows))])
    assert (mine <= n).all() and mine.sum() >= 0.97 * n.sum()
    # Components only join what is linked, and the smallest member of each stays.
    root = np.arange(len(rows))
    while True:
        new = np.where(linked, root[None, :], len(rows)).min(1)
        if (new == root).all():
            break
        root = new
    assert all(root[got[i].component_id] == root[i] and got[i].kept == (got[i].component_id == i) for i in range(len(rows)))
    assert sum(got[i].component_id == root[i] for i in range(len(rows))) >= 0.97 * len(rows)
    assert embedding_links.link_vectors(table.limit(0)).count() == 0
