"""Extract the main text of web pages with a recurrent block labeller.

A page becomes the sequence of its text blocks, each with the tags, classes and
ids above it and its hashed words. A small bidirectional LSTM reads the whole
sequence and tells for every block whether it belongs to the article, so what
stands before and after a block counts. The network is trained here, on pages
written from templates whose article is known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.tables import map_batches, read

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 16, 16
INPUTS = PATH_SIZE + WORD_SIZE + 3
TRAINING_PAGES, TRAINING_STEPS, BATCH_PAGES = 4_000, 1_000, 32

INLINE = frozenset("a abbr b big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup "
                   "time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
LISTS = {"li": {"ul", "ol", "menu"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "tr": {"table"},
         "dd": {"dl"}, "dt": {"dl"}, "option": {"select"}}

# A value is quoted only right after "="; any other quote belongs to the names around it.
_ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+"
# Comments, elements left out with all they hold (an svg may end in its own tag), tags, declarations.
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    rf"|<(script|style|noscript|template|svg|iframe|textarea|select|title|button)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][\w:-]*)({_ATTRIBUTES})>?|<[!?][^>]*>?", re.I | re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page: the names above it, its text and how much of it is linked."""
    found, stack, text, linked, at = [], [], [], 0, 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            text.append(piece)
            if any(tag == "a" for tag, _ in stack):
                linked += len(piece)

    def close() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append((tuple(name for _, names in stack for name in names), words, linked))
        text.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in EMPTY:
            text.append(" ")
            continue
        if name not in INLINE:
            close()
        if tag[2]:
            depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        if name not in INLINE:
            ends, stops = ({name}, LISTS[name]) if name in LISTS else ({"p"}, {"div", "td", "li", "article", "section"})
            for i in reversed(range(len(stack))):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in stops:
                    break
        words = [w for m in _NAMES.finditer(tag[4]) for w in re.findall("[a-z]+", (m[1] or m[2] or m[3] or "").lower())] \
            if "=" in tag[4] else []
        stack.append((name, [name, *(f".{w}" for w in words)]))
    add(page[at:])
    close()
    return found


_paths: dict[tuple[str, ...], np.ndarray] = {}


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    if path not in _paths:
        if len(_paths) > 100_000:
            _paths.clear()
        vector = np.zeros(PATH_SIZE, np.float32)
        for name in path:
            vector[crc32(name.encode()) % PATH_SIZE] = 1
        _paths[path] = vector
    return _paths[path]


def inputs(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row of numbers per block: its tag path, its hashed words, its length, links and end."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for row, (path, text, linked) in zip(rows, page):
        row[:PATH_SIZE] = _path_vector(path)
        words = text.lower().encode().split()
        for word in words:
            row[PATH_SIZE + crc32(word) % WORD_SIZE] += 1
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] /= len(words)
        row[-3:] = np.log1p(len(text)) / 8, min(linked / len(text), 1), text[-1] in ".!?"
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, inside: np.ndarray, weights: dict[str, np.ndarray], side: str) -> tuple[np.ndarray, list]:
    """Run one direction of the network over (time, page, input); past the end of a page the state is zero."""
    wide = x @ weights[f"x{side}"] + weights[f"b{side}"]
    hidden = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        gates = wide[t] + hidden @ weights[f"h{side}"]
        into, forget, out = (_sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
        new = np.tanh(gates[:, 3 * HIDDEN:])
        before, last = cell, hidden
        cell = (forget * cell + into * new) * inside[t]
        hidden = out * np.tanh(cell)
        kept.append((into, forget, out, new, before, cell, last))
        states[t] = hidden
    return states, kept


def _unread(x: np.ndarray, inside: np.ndarray, weights: dict, side: str, kept: list, slopes: np.ndarray) -> dict:
    """Slopes of one direction's weights."""
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_hidden = d_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
    d_h = np.zeros_like(weights[f"h{side}"])
    for t in reversed(range(len(x))):
        into, forget, out, new, before, cell, last = kept[t]
        d_hidden = d_hidden + slopes[t]
        bent = np.tanh(cell)
        d_cell = (d_cell + d_hidden * out * (1 - bent**2)) * inside[t]
        d_gates[t] = np.concatenate([d_cell * new * into * (1 - into), d_cell * before * forget * (1 - forget),
                                     d_hidden * bent * out * (1 - out), d_cell * into * (1 - new**2)], axis=1)
        d_h += last.T @ d_gates[t]
        d_hidden, d_cell = d_gates[t] @ weights[f"h{side}"].T, d_cell * forget
    return {f"x{side}": np.tensordot(x, d_gates, ((0, 1), (0, 1))), f"h{side}": d_h, f"b{side}": d_gates.sum((0, 1))}


def _padded(pages: list[np.ndarray], back: bool = False) -> np.ndarray:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        x[:len(page), i] = page[::-1] if back else page
    return x


def label(pages: list[np.ndarray], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For every block of every page, whether it is main text. Pages of like length are read together."""
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
    while order:
        some = [order.pop()]
        while order and len(some) < 256 and (len(some) + 1) * len(pages[some[0]]) <= 20_000:
            some.append(order.pop())
        own = [pages[i] for i in some]
        inside = _padded([np.ones((len(p), 1), np.float32) for p in own])
        ahead, back = (_read(_padded(own, side == "b"), inside, weights, side)[0] for side in "fb")
        for j, i in enumerate(some):
            n = len(pages[i])
            odds = ahead[:n, j] @ weights["of"] + back[:n, j][::-1] @ weights["ob"] + weights["c"]
            found[i] = odds[:, 0] > 0
    return found


def train(pages: list[np.ndarray], labels: list[np.ndarray], steps: int = TRAINING_STEPS) -> dict[str, np.ndarray]:
    """Fit the network by gradient descent; the start is fixed, so runs agree."""
    draw = np.random.default_rng(7)
    weights = {"c": np.zeros(1, np.float32)}
    for side in "fb":
        weights |= {f"x{side}": draw.normal(0, 0.1, (INPUTS, 4 * HIDDEN)), f"h{side}": draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)),
                    f"b{side}": np.zeros(4 * HIDDEN), f"o{side}": draw.normal(0, 0.3, (HIDDEN, 1))}
    weights = {k: v.astype(np.float32) for k, v in weights.items()}
    speed, pace = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = draw.choice(len(pages), BATCH_PAGES)
        own, truth = [pages[i] for i in some], [labels[i][:, None].astype(np.float32) for i in some]
        inside = _padded([np.ones((len(p), 1), np.float32) for p in own])
        slopes, odds, sides = {}, weights["c"], {}
        for side in "fb":
            x = _padded(own, side == "b")
            states, kept = _read(x, inside, weights, side)
            sides[side] = x, states, kept
        turned = np.zeros_like(sides["b"][1])
        for i, p in enumerate(own):
            turned[:len(p), i] = sides["b"][1][:len(p), i][::-1]
        odds = sides["f"][1] @ weights["of"] + turned @ weights["ob"] + weights["c"]
        wrong = (_sigmoid(odds) - _padded(truth)) * inside / inside.sum()
        slopes["c"] = wrong.sum((0, 1))
        slopes["of"], slopes["ob"] = (np.tensordot(s, wrong, ((0, 1), (0, 1))) for s in (sides["f"][1], turned))
        back = np.zeros_like(wrong)
        for i, p in enumerate(own):
            back[:len(p), i] = wrong[:len(p), i][::-1]
        for side, missed in (("f", wrong), ("b", back)):
            x, _, kept = sides[side]
            slopes |= _unread(x, inside, weights, side, kept, missed @ weights[f"o{side}"].T)
        for k, slope in slopes.items():
            speed[k], pace[k] = 0.9 * speed[k] + 0.1 * slope, 0.99 * pace[k] + 0.01 * slope**2
            weights[k] = weights[k] - 0.02 * (speed[k] / (1 - 0.9**step)) / (np.sqrt(pace[k] / (1 - 0.99**step)) + 1e-7)
    return weights


# Marks the blocks of a template that belong to the article.
MAIN = "\x01"

ARTICLE = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div class="post-content">',
           '<div id="article-body">', '<section class="entry">', '<div class="story">', '<div role="main">', '<article class="post">']
# Wrappers that do not say what they hold; {name} stands for any word.
PLAIN = ["", "<div>", "<div><div>", '<div class="{name}">', '<div id="{name}">', '<div class="{name}"><div class="{name}">', "<table><tr><td>",
         "<section>"]
AROUND = {
    "nav": ["<nav><ul>{links}</ul></nav>", '<div class="menu">{links}</div>', '<ul id="navigation">{links}</ul>',
            '<div class="breadcrumbs">{links}</div>'],
    "header": ["<header><h1>{few}</h1>{links}</header>", '<div id="header"><h2>{few}</h2><p>{few}</p></div>',
               '<header class="site-header"><p>{few}</p></header>'],
    "aside": ["<aside><h3>{few}</h3><p>{some}</p></aside>", '<div class="sidebar"><h3>{few}</h3><ul>{links}</ul><p>{some}</p></div>',
              '<div class="related"><h3>{few}</h3>{links}</div>', '<section class="widget"><p>{some}</p></section>'],
    "advert": ['<div class="ad">{some}</div>', '<div class="ads"><p>{some}</p></div>', '<div class="advert banner">{few}</div>',
               '<div class="sponsored"><p>{some}</p></div>', '<div id="promo"><b>{few}</b> {some}</div>', '<ins class="adsbygoogle">{few}</ins>'],
    "notice": ['<div class="cookie-notice"><p>{some}</p></div>', '<div id="cookie-banner">{some}</div>', '<div class="notice">{some}</div>',
               '<div class="alert"><p>{some}</p></div>', '<div role="dialog" class="popup consent"><p>{some}</p></div>',
               '<div class="gdpr">{some}</div>', '<div id="privacy-message"><p>{some}</p></div>'],
    "form": ['<form><label>{few}</label><input><p>{some}</p></form>', '<form class="newsletter"><p>{some}</p></form>',
             '<div class="subscribe"><h4>{few}</h4><form><label>{few}</label></form></div>'],
    "comments": ['<section class="comments"><h3>{few}</h3><div class="comment"><p>{some}</p></div><div class="comment"><p>{many}</p></div></section>',
                 '<div id="comments"><ul><li>{some}</li><li>{many}</li></ul></div>', '<ol class="comment-list"><li><p>{many}</p></li><li><p>{some}</p></li></ol>',
                 '<div id="disqus_thread"><p>{some}</p><p>{many}</p></div>', '<div class="replies"><div>{many}</div><div>{some}</div></div>',
                 '<div class="responses"><h3>{few}</h3><p>{many}</p></div>', '<div id="discussion"><p>{some}</p><p>{many}</p></div>'],
    "share": ['<div class="share">{links}</div>', '<ul class="social">{links}</ul>'],
    "footer": ["<footer>&copy; {some}</footer>", "<footer><p>{few}</p>{links}</footer>", '<div class="footer">{some}</div>',
               '<div id="footer"><p>&copy; {few}</p></div>'],
}
INSIDE = ["<p>{main}</p>"] * 8 + ["<h2>{main_few}</h2>", "<p><b>{main}<br>", "<ul><li>{main}</li><li>{main}</li></ul>",
                                 "<blockquote>{main}</blockquote>", *["<p>{main_few}</p>"] * 2, "<pre>{main}</pre>",
                                 "<table><tr><td>{main_few}</td><td>{main}</td></tr></table>", "<div>{main}</div>",
                                 '<p><a href="x">{main_few}</a> {plain}</p>', "<figure><figcaption>{main}</figcaption></figure>",
                                 "{main}<br><br>{plain}<br>{plain}"]


def template_page(draw: random.Random) -> str:
    """A made-up page in which every block of the article starts with MAIN."""
    # As in any language, a few words of the page make up much of its text.
    vocabulary = ["".join(draw.choices("abcdefghilmnoprstuvé", k=draw.randint(1, 9))) for _ in range(300)]
    shares = list(accumulate(1 / rank for rank in range(1, 301)))

    def words(least: int, most: int) -> str:
        return " ".join(draw.choices(vocabulary, cum_weights=shares, k=draw.randint(least, most))) + draw.choice([".", ".", "", "!"])

    def fill(shape: str) -> str:
        kinds = {"few": (1, 5), "some": (3, 25), "many": (15, 90), "plain": (3, 40), "main_few": (1, 8), "main": (2, 120)}
        def one(m: re.Match) -> str:
            if m[1] == "links":
                item = draw.choice(['<li><a href="x">{}</a></li>', '<a href="x">{}</a> '])
                return "".join(item.format(words(1, 3)) for _ in range(draw.randint(2, 8)))
            if m[1] == "name":
                return "".join(draw.choices("abcdefghilmnoprstuv", k=draw.randint(2, 9)))
            return MAIN * m[1].startswith("main") + words(*kinds[m[1]])
        return re.sub(r"\{(\w+)\}", one, shape)

    def around(*kinds: str) -> str:
        return "".join(fill(draw.choice(AROUND[k])) for k in kinds if draw.random() < 0.5)

    start = fill(draw.choice(ARTICLE if draw.random() < 0.7 else PLAIN))
    inner = [fill(draw.choice(INSIDE)) for _ in range(draw.randint(1, 14))]
    if draw.random() < 0.3:
        inner.insert(draw.randint(0, len(inner)), fill(draw.choice(AROUND[draw.choice(["advert", "share", "form", "aside", "notice"])])))
    if draw.random() < 0.15:
        inner.append(fill(draw.choice(AROUND["comments"])))
    title = fill(draw.choice(["<h1>{main_few}</h1>", "<h1>{main_few}</h1>", "<header><h1>{main_few}</h1></header>", ""]))
    end = "".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", start)))
    wrap = draw.choice([("", ""), ("", ""), ('<div class="wrapper">', "</div>"), ('<div id="page"><div class="container">', "</div></div>")])
    page = around("notice", "header", "nav", "advert", "aside") + start + title + "".join(inner) + end \
        + around("share", "comments", "aside", "advert", "form", "notice", "footer")
    return f"<html><body>{wrap[0]}{page}{wrap[1]}" + draw.choice(["</body></html>", ""])


def template_pages(count: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Network inputs and labels of made-up pages."""
    draw, pages, labels = random.Random(seed), [], []
    for _ in range(count):
        page = blocks(template_page(draw))
        labels.append(np.array([MAIN in text for _, text, _ in page]))
        pages.append(inputs([(path, text.replace(MAIN, "") or "x", linked) for path, text, linked in page]))
    return pages, labels


def _extract(weights: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                pages = [blocks(page or "") for page in part.column("_html").to_pylist()]
                main = label([inputs(page) for page in pages], weights)
                texts = [" ".join(text for (_, text, _), own in zip(page, keep) if own) for page, keep in zip(pages, main)]
                yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string())], [*part.schema.names[:-1], "text"])
    return run


def main_texts(pages: DataFrame, weights: dict[str, np.ndarray], html_column: str = "html",
               keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The main text of every page.

    pages: any table with a page's source; of the other columns, those in
    ``keep`` are returned. Blocks are joined in page order by one space. A null or
    empty page, or one without an article, gives an empty text; broken markup
    is read as far as it goes; repeated rows give equal rows; an empty table
    gives an empty result.
    """
    rows = pages.select(*keep, F.col(html_column).alias("_html"))
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]]
    return map_batches(rows, _extract(weights), ", ".join([*columns, "text string"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text and its length in code points."""
    weights = train(*template_pages(TRAINING_PAGES, seed=1))
    return main_texts(read(spark, data_dir, "pages"), weights).withColumn("n_chars", F.char_length("text").cast("long"))
