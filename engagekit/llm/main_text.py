"""The main text of web pages, from flat text blocks.

A page is cut into blocks at its block-level tags.  Each block is described by
its number of words and share of linked words, by those of its neighbours, and
by what it stands in.  A decision tree, grown from the labelled blocks below,
says which blocks belong to the article."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import packed

TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/][^>]*(?:>|$)|<[a-zA-Z][^>]*$""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
#: Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "object", "button", "title"}
#: What a form has besides text.
LABELS = {"label", "legend", "output", "datalist"}
#: Start and end tags of elements whose end is looked up.
PAIRED = re.compile(
    rf"""<!--.*?(?:-->|$)|<script(?=[\s/>]).*?(?:</script\s*>|$)|<(/?)({"|".join(sorted((SKIPPED | LABELS | {"form"}) - {"script"}))})(?=[\s/>])((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
SCRIPT_END = re.compile(r"</script\s*>", re.I)
#: Tags that end a skipped element without an end tag of its own.
EDGE = re.compile(
    r"</?(?:address|article|aside|blockquote|body|center|dd|details|div|dl|dt|fieldset|figure|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|tbody|td|th|tr|ul)(?=[\s/>])", re.I)
#: A slash that closes an element at once, not the end of an unquoted value.
CLOSED = re.compile(r"""(?:^|[\s"'])/\s*$|^[^=]*/\s*$""")
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ASIDE = {"nav", "aside", "footer", "menu", "dialog", "header"}
#: Words that name a part beside the article in a class, id or role.
ASIDE_WORD = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?|sidebar|side|widget"
    r"|complementary|contentinfo|footer|header|masthead|share|sharing|social|login|search|pagination|pager|toolbar|skip")
#: Words for parts that can hold articles of their own.
REPLY_WORD = re.compile(r"comments?|respond|replies|reply|disqus|related|recommended")
#: Words that can stand beside those in a name and leave its meaning: site-footer, but not has-sidebar.
HEADED = {"post", "posts", "entry", "article", "articles", "section", "block", "item", "items"}
PLAIN_WORDS = HEADED | {"site", "main", "primary", "secondary", "global", "box", "bar", "area", "container", "wrapper", "wrap", "inner", "list", "link", "links", "button", "buttons", "icons", "form"}

#: Labelled blocks: words, linked share, words and linked share of the block before and of the
#: one behind, 1 if in a part beside the article, 1 if in an article element, and 1 for main text.
LABELLED = [
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 9, 0.0, 1, 0, 0), (9, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0), (30, 0.1, 60, 0.0, 0, 0.0, 1, 0, 0),
    (80, 0.0, 40, 0.0, 60, 0.0, 1, 0, 0), (12, 0.0, 90, 0.0, 15, 0.0, 1, 1, 0), (25, 0.0, 4, 0.0, 30, 0.0, 1, 1, 0), (5, 0.4, 70, 0.0, 0, 0.0, 1, 0, 0), (120, 0.0, 3, 0.0, 2, 1.0, 1, 0, 0),
    (1, 0.0, 30, 0.0, 50, 0.0, 0, 1, 1), (8, 0.0, 4, 0.0, 70, 0.0, 0, 1, 1), (70, 0.0, 8, 0.0, 55, 0.0, 0, 1, 1), (55, 0.2, 70, 0.0, 3, 0.0, 0, 1, 1), (3, 0.0, 55, 0.1, 0, 0.0, 0, 1, 1),
    (2, 0.0, 1, 1.0, 2, 0.0, 0, 1, 1), (40, 0.5, 60, 0.0, 45, 0.0, 0, 1, 1), (6, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (15, 0.3, 20, 0.0, 20, 0.0, 0, 1, 1), (4, 0.25, 20, 0.0, 90, 0.0, 0, 1, 1),
    (1, 1.0, 80, 0.0, 1, 1.0, 0, 1, 1), (3, 1.0, 1, 1.0, 2, 1.0, 0, 1, 1), (6, 0.9, 40, 0.0, 7, 1.0, 0, 1, 1), (5, 1.0, 6, 0.9, 0, 0.0, 0, 1, 1), (2, 1.0, 45, 0.0, 50, 0.0, 0, 1, 1),
    (60, 0.0, 5, 0.0, 70, 0.0, 0, 0, 1), (45, 0.1, 60, 0.0, 30, 0.0, 0, 0, 1), (30, 0.0, 45, 0.1, 8, 0.5, 0, 0, 1), (7, 0.0, 2, 1.0, 60, 0.0, 0, 0, 1), (12, 0.0, 60, 0.0, 45, 0.0, 0, 0, 1),
    (18, 0.0, 30, 0.0, 25, 0.0, 0, 0, 1), (100, 0.2, 0, 0.0, 0, 0.0, 0, 0, 1), (4, 0.0, 50, 0.0, 60, 0.0, 0, 0, 1), (25, 0.0, 6, 0.0, 3, 1.0, 0, 0, 1), (22, 0.0, 1, 1.0, 1, 1.0, 0, 0, 1),
    (50, 0.9, 0, 0.0, 60, 0.0, 1, 0, 0), (45, 0.5, 70, 0.0, 5, 0.0, 1, 1, 0), (60, 1.0, 5, 0.0, 40, 0.0, 0, 0, 0), (90, 0.6, 80, 0.0, 10, 0.0, 1, 0, 0), (44, 0.95, 30, 0.0, 4, 0.0, 0, 1, 1),
    (12, 0.5, 3, 1.0, 70, 0.0, 1, 0, 0), (9, 0.6, 0, 0.0, 55, 0.0, 1, 0, 0), (5, 0.5, 60, 0.0, 48, 0.0, 1, 1, 0), (14, 0.4, 20, 0.0, 80, 0.0, 1, 0, 0), (8, 0.45, 1, 1.0, 65, 0.0, 1, 0, 0),
    (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (5, 0.8, 30, 0.0, 6, 0.8, 0, 0, 0), (4, 0.0, 3, 1.0, 5, 1.0, 0, 0, 0), (6, 0.0, 2, 1.0, 4, 0.0, 0, 0, 0),
    (3, 0.0, 4, 0.0, 2, 1.0, 0, 0, 0), (8, 0.5, 2, 1.0, 3, 1.0, 0, 0, 0), (20, 0.9, 4, 1.0, 25, 0.8, 0, 0, 0), (30, 0.7, 20, 0.9, 5, 0.0, 0, 0, 0), (5, 0.0, 3, 0.0, 0, 0.0, 0, 0, 0),
]


def grow(rows: list[tuple], depth: int = 6) -> tuple | int:
    """A decision tree by Gini impurity: (feature, limit, if at most, if above)
    or a label.  The last value of each row is its label."""
    labels = [r[-1] for r in rows]
    common = int(2 * sum(labels) >= len(labels))
    if depth == 0 or len(set(labels)) == 1:
        return common
    best = None
    for f in range(len(rows[0]) - 1):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[r[-1] for r in rows if (r[f] <= limit) == side] for side in (True, False)]
            impurity = sum(sum(s) * (1 - sum(s) / len(s)) for s in sides)
            if best is None or impurity < best[0]:
                best = (impurity, f, limit)
    if best is None:
        return common
    _, f, limit = best
    return f, limit, grow([r for r in rows if r[f] <= limit], depth - 1), grow([r for r in rows if r[f] > limit], depth - 1)


@cache
def tree() -> tuple | int:
    return grow(LABELLED)


@dataclass(slots=True)
class Named:
    """A part that stands beside the article by its name only, or as a form."""

    replies: bool
    holds_article: bool = False
    words: int = 0


def ends(page: str) -> dict[int, int]:
    """Where skipped elements, labels and forms end, by the end of their start
    tag; without those that have no end tag."""
    found: dict[int, int] = {}
    open_: dict[str, list[int]] = {}
    for m in PAIRED.finditer(page):
        name = (m[2] or "").lower()
        if not name:
            continue
        if not m[1]:
            if name == "form" or not CLOSED.search(m[3]):
                open_.setdefault(name, []).append(m.end())
        elif open_.get(name):
            found[open_[name].pop()] = m.end()
    return found


@lru_cache(1 << 14)
def kind_of_name(name: str) -> str:
    """What a whole class, id or role says: "aside", "replies" or nothing."""
    words = [w for w in re.split("[-_]+", name.lower()) if w and not w[0].isdigit()]
    kinds = {"replies" if REPLY_WORD.fullmatch(w) else "aside" if ASIDE_WORD.fullmatch(w) else "" if w in PLAIN_WORDS else "other" for w in words}
    if "other" in kinds or "header" in words and not HEADED.isdisjoint(words):  # the header of a post has its title
        return ""
    return max(kinds, default="")


def blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """The text blocks of a page: text, words, share of linked words, and
    whether it stands beside or in an article.

    A name alone doesn't put an article, or what is around one, beside the text.
    Only comments and further reading do so with articles of their own, if the
    page has another.  A form stands beside the text unless it holds an article
    or at least half of the page's words, as one around the whole page does."""
    found, text, linked = [], [], []
    stack: list[tuple[str, int, int, tuple[Named, ...]]] = []
    in_link, at = 0, 0
    end_of = ends(page)
    forms: list[Named] = []

    def flush() -> None:
        words = "".join(text).split()
        if words:
            share = min(1.0, len("".join(linked).split()) / len(words))
            found.append((" ".join(words), len(words), share, *(stack[-1][1:] if stack else (0, 0, ()))))
            for part in found[-1][5]:
                part.words += len(words)
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        piece = html.unescape(piece)
        text.append(piece)
        if in_link:
            linked.append(piece)

    while m := TOKEN.search(page, at):
        add(page[at : m.start()])
        at, name = m.end(), (m[2] or "").lower()
        if not name:
            continue
        if m[1]:
            if name == "a":
                in_link = 0
                linked.append(" ")
            if name not in INLINE:
                flush()
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in SKIPPED or name in LABELS and any(s[0] == "form" for s in stack):
            flush() if name not in INLINE else None
            if name == "script" and not CLOSED.search(m[3]):
                end = SCRIPT_END.search(page, at)
                at = end.end() if end else len(page)
            elif at in end_of:
                at = end_of[at]
            elif not CLOSED.search(m[3]):
                end = EDGE.search(page, at)
                at = end.start() if end else len(page)
            continue
        if name == "br":
            add(" ")
        if name == "a":
            in_link = 1
        if name not in INLINE:
            flush()
        if name in VOID:
            continue
        if name in ("p", "li", "td", "tr", "dt", "dd") and stack and stack[-1][0] == name or stack and stack[-1][0] == "p" and EDGE.match(m[0]):
            stack.pop()
        aside, article, named = stack[-1][1:] if stack else (0, 0, ())
        beside, kind = name in ASIDE and not (name == "header" and article), ""
        if m[3] and name not in ("html", "body", "main"):
            has = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[3])}
            beside = beside or has.get("hidden", "false").lower() != "false" or bool(NOT_SHOWN.search(has.get("style", "")))
            kind = max(map(kind_of_name, " ".join(has.get(k, "") for k in ("class", "id", "role")).split()), default="")
            kind = kind or ("aside" if has.get("aria-hidden", "").lower() == "true" else "")
        if name == "form" and at in end_of:
            forms.append(Named(False))
            named = (*named, forms[-1])
        if kind:
            named = (*named, Named(kind == "replies"))
        if name in ("article", "main") and not any(s[0] == "article" for s in stack):
            for part in named:
                part.holds_article = True
        if name not in INLINE or beside or kind:
            if name in INLINE:
                flush()
            stack.append((name, int(aside or beside), int(article or name in ("article", "main")), named))
    add(page[at:])
    flush()
    total = sum(b[1] for b in found)
    for form in forms:
        form.holds_article = form.holds_article or 2 * form.words >= total
    another = any(article and not aside and not any(part.replies for part in named) for *_, aside, article, named in found)
    return [(*b[:3], int(b[3] or any(not part.holds_article or part.replies and another for part in b[5])), b[4]) for b in found]


def extract(page: str | None) -> str:
    """The article of a page, one line for each of its blocks.

    On a page that marks no article, a short block is hard to tell by itself: it
    belongs to the text if it follows or leads to a block that does, and so does a
    link between two such blocks.  If no block is text by itself, all are that
    aren't linked and don't stand beside the text."""
    found = blocks(page or "")
    size = [(0, 0.0), *[b[1:3] for b in found], (0, 0.0)]
    kept = []
    for i, (_, n, share, aside, article) in enumerate(found):
        features, node = (n, share, *size[i], *size[i + 2], aside, article), tree()
        while not isinstance(node, int):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        kept.append(bool(node))
    if not any(b[4] for b in found):
        plain = [not aside and share < 0.5 and any(map(str.isalnum, text)) for text, _, share, aside, _ in found]
        if not any(kept):
            kept = plain
        for order in (range(1, len(found)), range(len(found) - 2, -1, -1)):
            for i in order:
                kept[i] = kept[i] or plain[i] and kept[i - order.step]
        kept = [k or 0 < i < len(found) - 1 and not found[i][3] and kept[i - 1] and kept[i + 1] for i, k in enumerate(kept)]
    return "\n".join(b[0] for b, k in zip(found, kept) if k)


def main_text(page: Column) -> Column:
    """The article of an HTML column: no menus, headers, footers, sidebars,
    notices, adverts, forms, scripts or comments.  Null and empty pages, and
    pages without an article, give an empty text."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p) for p in pages.to_pylist()], pa.string())

    return of(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    packed.short_batches(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
