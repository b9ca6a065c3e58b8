"""Main text of web pages, by a tree-structured graphical model over the page's elements.

A page is a tree: block elements are inner nodes, blocks of text are leaves.
Every node is in one of three states: *frame* (holds content and other
things), *content*, or *other* (menus, adverts, forms and so on).  What a node
looks like speaks for a state, and so does the state of its parent.  Messages
pass from the leaves to the root and back (sum-product), which gives each
node's exact marginals.  The text of leaves that are content with a
probability of one half or more is the page's main text.

Both kinds of potentials are learned from labelled pages: pages of the corpus
whose own markup names the article, and small typical layouts built here, so
that pages without such markup are understood as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table

FRAME, CONTENT, OTHER = STATES = range(3)
# Labelled pages of the corpus that teach the model, at most.
FIT_PAGES = 2000

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q "
             "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
# Elements whose text is never shown as part of the page.
HIDDEN = set("head script style noscript template title textarea select option button svg math "
             "iframe object audio video canvas".split())
GENERIC = ("div", "section")
# A new element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
# An open element is not ended from inside one of these.
SCOPES = set("ul ol dl table body html".split())

# One look makes no state less likely than by this factor; elements that say more have their own.
LEAST = 0.001
LEAST_BY_TAG = {"<body>": 1e-9, "<article>": 1e-9}

# Words in class names and ids of typical layouts.
OTHER_NAMES = (
    "nav navbar navigation menu breadcrumb breadcrumbs header masthead topbar banner footer bottom "
    "copyright sidebar aside widget related recommended more share social follow cookie cookies "
    "consent notice alert popup modal overlay newsletter subscribe signup ad ads advert "
    "advertisement sponsor sponsored promo comments comment reply respond discussion login search "
    "form pagination pager tags legal disclaimer").split()
CONTENT_NAMES = "content article post entry story main body text single page".split()
OTHER_TAGS = "nav header footer aside form".split()
ARTICLES = ("<article>", "<main>")


class PageTree(HTMLParser):
    """The nodes of a page in document order: parent, look and, for leaves, the text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.looks, self.texts = [-1], [("html",)], [None]
        self.open = [(0, "html")]
        self.parts: list[str] = []
        self.n_linked = self.links = self.hidden = 0
        self.has_body = False
        self.feed(html)
        self.close()
        self.end_block()

    def add(self, look: tuple, text: str | None = None) -> int:
        self.parents.append(self.open[-1][0])
        self.looks.append(look)
        self.texts.append(text)
        return len(self.looks) - 1

    def end_block(self) -> None:
        """Turn the text since the last border of a block into a leaf."""
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                n_words = text.count(" ") + 1
                self.add((f"words{min(n_words.bit_length(), 7)}",
                          f"linked{round(2 * min(1, self.n_linked / len(text)))}"), text)
            self.parts, self.n_linked = [], 0

    def end_element(self, depth: int) -> None:
        for _, tag in self.open[depth:]:
            self.hidden -= tag in HIDDEN
        del self.open[depth:]
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag == "br":
            self.parts.append(" ")
            return
        self.end_block()
        if tag in VOID or tag == "html" or tag == "body" and self.has_body:
            return
        if tag not in HIDDEN and tag != "body" and not self.has_body:
            self.handle_starttag("body", [])  # as browsers do where the tag is left out
        self.has_body = self.has_body or tag == "body"
        if self.open[-1][1] == "p":
            self.end_element(len(self.open) - 1)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][1] in ENDS.get(tag, ()):
                self.end_element(depth)
                break
            if self.open[depth][1] in SCOPES:
                break
        names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        words = sorted(set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())))
        # A name says what a division is for; without one it is a plain division.
        look = words if words and tag in GENERIC else [f"<{tag}>", *words]
        self.open.append((self.add(tuple(look)), tag))
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][1] == tag:
                self.end_element(depth)
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.n_linked += len(data)


def states_of(tree: PageTree) -> list[int] | None:
    """The state of every node as the page's own markup tells it; None if it doesn't.

    The page must have exactly one article (or, without any, one main part).
    Elements inside it that are named like other things are not content.
    """
    for tag in ARTICLES:
        roots = [i for i, look in enumerate(tree.looks) if look[0] == tag]
        if roots:
            break
    if len(roots) != 1:
        return None
    other = {f"<{tag}>" for tag in OTHER_TAGS} | set(OTHER_NAMES)
    states = []
    for i, (parent, look) in enumerate(zip(tree.parents, tree.looks)):
        inside = i == roots[0] or (i > 0 and states[parent] == CONTENT)
        states.append(CONTENT if inside and not other & set(look) else OTHER)
    above = tree.parents[roots[0]]
    while above >= 0:
        states[above] = FRAME
        above = tree.parents[above]
    return states


def typical_pages() -> Iterator[str]:
    """Small layouts with an article, and other parts around and inside it, by their usual names."""
    text = "<p>" + "word " * 40 + "</p><p>" + "word " * 15 + "</p>"
    links = "<ul>" + "<li><a>word</a></li>" * 4 + "</ul>"
    for i, name in enumerate(OTHER_NAMES):
        inner = (links, "<p>" + "word " * 12 + "</p>", "word word word")[i % 3]
        part, tag = f'<div class="{name}">{inner}</div>', OTHER_TAGS[i % len(OTHER_TAGS)]
        article = f'<main class="{CONTENT_NAMES[i % len(CONTENT_NAMES)]}"><h1>word word</h1>{text}'
        yield (f"<body><{tag}>{inner}</{tag}><div>{part}<div>{article}<div>{text}</div>"
               f"<ul><li>{'word ' * 9}</li></ul></main></div></div></body>")
        yield f"<body><div>{article}{part}{text}<{tag}>{inner}</{tag}></main></div>{part}</body>"


def without_article(tree: PageTree, states: list[int]) -> list[int]:
    """Take the article element out of ``tree``, so that its parts stand in the frame around it."""
    at = next(i for i, look in enumerate(tree.looks) if look[0] in ARTICLES)
    around = tree.parents[at]
    tree.parents = [(around if p == at else p) - (p > at) for p in tree.parents]
    for values in (tree.parents, tree.looks, tree.texts, states):
        del values[at]
    return states


def count_evidence(tree: PageTree, states: list[int], weight: int = 1) -> Counter:
    """How often each look, or none in particular, goes with the states of a parent and its child."""
    counts: Counter = Counter()
    for parent, look, state in list(zip(tree.parents, tree.looks, states))[1:]:
        for word in ("", *look):
            # main and article are two names of one thing.
            counts[word.replace("<main>", "<article>"), states[parent], state] += weight
    return counts


def is_plain(word: str) -> bool:
    """Whether a word of a look is a text's length or a tag that any part of a page may have."""
    return word[-1].isdigit() or word[0] == "<" and word[1:-1] not in OTHER_TAGS


class PageModel:
    """Potentials of the tree, from counts of labelled pages."""

    def __init__(self, counts: Counter):
        seen: dict[str, list[list[float]]] = {"": [[0.0] * 3 for _ in STATES]}
        for (word, parent, state), n in counts.items():
            seen.setdefault(word, [[0.0] * 3 for _ in STATES])[parent][state] += n
        totals = [[n + 0.01 for n in row] for row in seen.pop("")]
        self.steps = [[n / sum(row) for n in row] for row in totals]
        self.looks = {word: [[(n + 0.01) / (total + 1) for n, total in zip(*rows)]
                             for rows in zip(table, totals)] for word, table in seen.items()}
        self.known: dict[tuple, list[list[float]]] = {}

    def potentials(self, look: tuple) -> list[list[float]]:
        """How well a look goes with a node's own state, by the state of its parent.

        Paragraphs, lists and the length of a text tell the parts of a frame
        apart.  Inside an article or a list of comments they say nothing, since
        both are made of them; there only telling names count.  So a part of an
        article without any name belongs to it, however deep it lies.  Words
        never seen say nothing anywhere.
        """
        if look not in self.known:
            fits = [[1.0] * 3 for _ in STATES]
            if all(map(is_plain, look)):
                fits[CONTENT][OTHER] = LEAST
            for word in look:
                word = word.replace("<main>", "<article>")
                if table := self.looks.get(word):
                    least = LEAST_BY_TAG.get(word, LEAST)
                    plain = is_plain(word)
                    rows = [FRAME] if plain else STATES
                    top = max(max(table[r]) for r in rows)
                    for r in rows:
                        fits[r] = [f * max(x / top, least) for f, x in zip(fits[r], table[r])]
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[look] = [[max(f, 1e-9) for f in row] for row in fits]
        return self.known[look]

    def marginals(self, parents: list[int], looks: list[tuple]) -> list[list[float]]:
        """Exact probabilities of every node's states; the root is a frame."""
        links: list = [None] * len(looks)
        upward: list = [None] * len(looks)
        below = [[1.0] * 3 for _ in looks]
        for i in range(len(looks) - 1, 0, -1):
            # By the parent's state: how well each own state goes with it and with the look.
            links[i] = [[t * f for t, f in zip(step, fits)]
                        for step, fits in zip(self.steps, self.potentials(looks[i]))]
            a, b, c = below[i]
            message = [s[0] * a + s[1] * b + s[2] * c for s in links[i]]
            top = max(message)
            upward[i] = message = [m / top for m in message]
            mixed = [x * m for x, m in zip(below[parents[i]], message)]
            most = max(mixed)
            below[parents[i]] = [max(x / most, 1e-200) for x in mixed]
        out = [[1.0, 0.0, 0.0]]
        for i in range(1, len(looks)):
            # What the parent knows without this node, sent down.
            a, b, c = (p / max(m, 1e-200) for p, m in zip(out[parents[i]], upward[i]))
            x, y, z = links[i]
            belief = [w * (a * x[s] + b * y[s] + c * z[s]) for s, w in enumerate(below[i])]
            total = sum(belief)
            out.append([v / total for v in belief])
        return out

    def main_text(self, html: str | None) -> str:
        tree = PageTree(html or "")
        if all(text is not None for text in tree.texts[1:]):
            return "\n".join(tree.texts[1:])  # no element, so all of it is text
        chances = self.marginals(tree.parents, tree.looks)
        return "\n".join(text for text, chance in zip(tree.texts, chances)
                         if text is not None and chance[CONTENT] >= 0.5)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for html in batch.column("html").to_pylist():
            tree = PageTree(html)
            if states := states_of(tree):
                counts.update(count_evidence(tree, states))
        rows = [(*key, n) for key, n in counts.items()]
        columns = zip(*rows) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), t) for c, t in zip(columns, (
                pa.string(), pa.int32(), pa.int32(), pa.int64()))], ["word", "parent", "state", "n"])


def learn_pages(pages: DataFrame, html_column: str = "html", fit_pages: int = FIT_PAGES) -> PageModel:
    """Learn from at most ``fit_pages`` different pages that name their article, and typical layouts.

    The sample is those with the smallest hashes, so only hashes are sorted.
    Only counts of looks and states reach the driver.  Looks that occur once
    in the sample are left out, so that chance names don't add up.
    """
    html = F.col(html_column)
    labelled = pages.select(html.alias("html"), F.xxhash64(html).alias("hash")).where(
        html.rlike("(?i)<(article|main)[ >]"))
    last = labelled.select("hash").distinct().orderBy("hash").limit(fit_pages).agg(
        F.max("hash")).first()[0]
    sample = labelled.where(F.col("hash") <= F.lit(last).cast("long")).select("html")
    rows = sample.mapInArrow(_evidence, "word string, parent int, state int, n long").groupBy(
        "word", "parent", "state").agg(F.sum("n").alias("n")).where("n > 1").collect()
    counts = Counter({(r.word, r.parent, r.state): r.n for r in rows})
    n_pages = counts["<body>", FRAME, FRAME]
    typical = [PageTree(page) for page in typical_pages()]
    # The typical layouts weigh as much as the corpus.
    weight = max(1, n_pages // len(typical))
    for tree in typical:
        states = states_of(tree)
        counts.update(count_evidence(tree, states, weight))
        counts.update(count_evidence(tree, without_article(tree, states), weight))
    return PageModel(counts)


def extract_text(pages: DataFrame, model: PageModel, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, replacing any column of that name.

    Blocks are joined by line ends; inside a block, white space is one blank.
    Null, empty and textless pages give an empty text.  Repeated rows give
    equal texts, and all other columns stay.
    """
    kept = [c for c in pages.columns if c != "text"]
    shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                      for f in pages.schema if f.name in kept and f.name != html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(html.as_py()) for html in batch.column(html_column)]
            names = [n for n in batch.schema.names if n != html_column]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array(texts, pa.string())], [*names, "text"])

    return pages.select(*kept).mapInArrow(extract, f"{shape}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, and its length in characters."""
    pages = read_corpus_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages, learn_pages(pages)).withColumn(
        "n_chars", F.length("text").cast("long"))
