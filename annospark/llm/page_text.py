"""Main text of web pages, without the template of their host and without what stands around the article.

The tokens of a page are its elements, told apart by their path and class, and
its texts.  Each token of a host has an occurrence vector: how often it stands
on each page.  Tokens with equal vectors form a class, as they come from the
same place of the template:

* Texts on at least half of the pages are the template's own.  Elements with
  nothing but such text (menus, notices) are left out.
* Elements that repeat within a page, always together, are the fields of a
  record; classes nest where the outermost element of a record stands in
  another class.  Lists of records (comments, links to other pages) are left
  out, unless the element around them holds most of the page's text or belongs to the article.

What remains are the slots of the template that hold the page's own text.
Elements that say by their kind or name that they are navigation, advertising
and the like are left out too, unless they hold the main text.  All other text
stays, and so do repeated headings and phrases within the article.

Vectors are kept as sums of hashes, so they are added up before the shuffle;
pages of one host are never gathered, and a host's template has at most twice
as many tokens as its average page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annospark.llm.common import saved

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_PART = re.compile(r"[a-z]+")
# Elements open at one place; as in browsers, deeper ones stand beside the innermost instead of in it.
_DEPTH = 512

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that are left out if all their text is the template's.
_CONTAINERS = frozenset("aside center details dialog div dl fieldset footer form header menu nav ol section table td tr ul".split())
# Elements for content around the article.
_AROUND = frozenset("nav aside footer button head dialog menu".split())
# Words in class, id or role that tell of content around the article.
_AROUND_WORDS = frozenset("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo
    cookie cookies consent disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pager pagination
    popup popups promo promoted promotion related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe subscription toolbar widget widgets""".split())
# Words that say nothing of the content; a name tells of content around the article if it has only these besides.
_PLAIN_WORDS = frozenset("""area bar block bottom box container inner item items left links list outer panel posts primary right secondary section
    site slot thread top unit wrap wrapper""".split())
# Words for an element that has something or lacks it, rather than being it.
_HAVING_WORDS = frozenset("and has hide hides is no not show shows with without".split())


def _tells_around(names: str) -> bool:
    """Whether one of the names in class, id and role is that of content around the article.

    The last word of a compound says what it is (``post-comments``), unless the name is about having it (``has-comments``).
    """
    for name in names.lower().split():
        parts = _PART.findall(name)
        known = _AROUND_WORDS.intersection(parts)
        if known and not _HAVING_WORDS.intersection(parts) and (parts[-1] in known or known | _PLAIN_WORDS >= set(parts)):
            return True
    return False


# Name, place of the element around it, whether its name tells of content around the article, path.
Element = tuple[str, int, bool, int]


def parse(page: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Elements of a page and its events.

    An event is the place of an element with a text in it, or with None for a
    tag of its own.  A text comes with its white space and character references
    as they stand.  Elements that are never closed end with the element around
    them; a new block ends an open paragraph.  The first element is the page.
    """
    elements: list[Element] = [("", -1, False, 0)]
    events: list[tuple[int, str | None]] = []
    stack = [("", 0)]  # name, place in elements
    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            events.append((stack[-1][1], page[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            if any(name == x[0] for x in stack):
                while stack[-1][0] != name:
                    stack.pop()
                events.append((stack.pop()[1], None))
            continue
        if name in _BLOCKS:
            if any(x[0] == "p" for x in stack):
                while stack.pop()[0] != "p":
                    pass
            if name in ("li", "td", "th", "tr", "dt", "dd") and stack[-1][0] == name:
                stack.pop()
        events.append((len(elements), None))
        names = " ".join("".join(x) for x in _NAMES.findall(tag["rest"])) if "=" in tag["rest"] else ""
        around = stack[-1 if len(stack) < _DEPTH else -2][1]
        elements.append((name, around, bool(names) and _tells_around(names), _token(f"{elements[around][3]} {name}", names)))
        if name not in _VOID and not tag["rest"].endswith("/"):
            del stack[_DEPTH - 1:]
            stack.append((name, len(elements) - 1))
    if at < len(page):
        events.append((stack[-1][1], page[at:]))
    return elements, events


def _token(name: str, text: str) -> int:
    """A text and the kind of its element as one signed number."""
    return xxhash.xxh64_intdigest(f"{name} {text}".encode()) - (1 << 63)


def _left_out(elements: list[Element], events: list[tuple[int, str | None]], template: frozenset[int], records: frozenset[int]) -> list[bool]:
    """For each element of a page, whether its text is left out."""
    # Characters of an element's own text, of the template's text outside headings, and whether main, article and h1 are in it.
    own, repeated = [0] * len(elements), [0] * len(elements)
    mains, articles, titles = ([int(e[0] == name) for e in elements] for name in ("main", "article", "h1"))
    for place, text in events:
        if text and (text := text.strip()):
            name = elements[place][0]
            if template and _token(name, text) in template:
                repeated[place] += len(text) * (name not in _HEADINGS)
            else:
                own[place] += len(text)
    titles = [int(t and own[k] > 0) for k, t in enumerate(titles)]
    for place in range(len(elements) - 1, 0, -1):
        for counts in (own, repeated, mains, articles, titles):
            counts[elements[place][1]] += counts[place]
    out, within = [False] * len(elements), [False] * len(elements)
    for place, (name, parent, told, path) in enumerate(elements[1:], 1):
        within[place] = within[parent] or name in ("article", "main")
        if out[parent]:
            out[place] = True
        elif name in _CONTAINERS and repeated[place] and not own[place] and not articles[place] and not mains[place]:
            out[place] = True
        elif path in records and not within[place] and not titles[place] and 2 * own[parent] <= own[0]:
            out[place] = True
        elif name not in _HEADINGS and name not in ("html", "body", "main"):
            header = name == "header" and not within[parent] and not titles[place]
            if told or name in _AROUND or header:
                most = 2 * own[place] > own[0]
                alone = articles[place] == articles[0] and mains[0] == 0
                out[place] = not (mains[place] or most and alone and (articles[0] or name not in _AROUND))
    return out


def blocks(page: str, template: frozenset[int] = frozenset(), records: frozenset[int] = frozenset()) -> list[str]:
    """Texts of the blocks of a page, without the host's template and content around the article."""
    elements, events = parse(page)
    left_out = _left_out(elements, events, template, records)
    out, block = [], []
    for place, text in events:
        if text is None:
            name = elements[place][0]
            if name in _BLOCKS and block:
                out.append("".join(block))
                block = []
            elif name == "br":
                block.append(" ")
        elif not left_out[place]:
            block.append(text)
    out.append("".join(block))
    return out


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``texts`` of its template, and ``records``, the paths of elements that begin one (``pages``: ``host``, ``html``).

    Hosts of fewer than three pages have none.  Tokens that always come with the
    same longest text are those of copied pages, not of a template.
    """
    names = ["host", "token", "outer", "pages", "times", "vector", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts: dict[tuple[str, int | None, int | None], list[int]] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                elements, events = parse(page)
                texts = [(elements[place][0], text.strip()) for place, text in events if text and not text.isspace()]
                longest = _token("", max((t for _, t in texts), key=lambda t: (len(t), t), default=""))
                # An element comes with the path of the one around it, a text with none.
                tokens = Counter((_token(*t), None) for t in texts)
                tokens.update((e[3], elements[e[1]][3]) for e in elements[1:])
                tokens[None, None] = 1
                for key, times in tokens.items():
                    vector = xxhash.xxh32_intdigest(f"{longest} {times}")
                    if fact := facts.get((host, *key)):
                        fact[:] = fact[0] + 1, fact[1] + times, fact[2] + vector, min(fact[3], longest), max(fact[4], longest)
                    else:
                        facts[host, *key] = [1, times, vector, longest, longest]
            columns = [*zip(*facts), *zip(*facts.values())] if facts else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], names)

    tokens = (pages.mapInArrow(run, "host string, " + ", ".join(f"{n} long" for n in names[1:])).groupBy("host", "token", "outer")
              .agg(*[F.sum(c).alias(c) for c in ("pages", "times", "vector")], F.min("low").alias("low"), F.max("high").alias("high"))
              .where("pages >= 3"))
    tokens = saved(tokens, "page-text")
    whole = tokens.where("token is null").select("host", F.col("pages").alias("of"))
    classes = (tokens.where("token is not null and low < high").join(whole, "host").where("2 * pages >= of")
               .groupBy("host", "pages", "times", "vector").agg(
                   F.collect_list(F.when(F.col("outer").isNull(), F.col("token"))).alias("texts"),
                   F.collect_list(F.when(F.col("outer").isNotNull(), F.struct("token", "outer"))).alias("elements")))
    # A record has several elements; it begins with the one whose surroundings are not part of it.
    begins = F.expr("CASE WHEN times > pages AND size(elements) > 1 "
                    "THEN transform(filter(elements, e -> NOT array_contains(elements.token, e.outer)), e -> e.token) ELSE array() END")
    return classes.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("texts"), F.flatten(F.collect_list(begins)).alias("records"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url`` and the main ``text``, its blocks joined by line breaks.

    Character references are decoded, white space within a block becomes one
    space, and blocks without text are left out.  A null or empty page has the
    empty text.  Pages without a host in their URL share one template.
    Repeated rows stay.
    """
    host = F.regexp_extract(F.lower(F.coalesce(F.col(url_col), F.lit(""))), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1)
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    templates = saved(deduce_templates(rows.select("host", "html")), "page-text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, *template in zip(*(batch.column(c).to_pylist() for c in ("html", "texts", "records"))):
                lines = (" ".join(html.unescape(b).split()) for b in blocks(page, *(frozenset(t or ()) for t in template)))
                texts.append("\n".join(x for x in lines if x))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "texts", "records")
            .mapInArrow(run, "page_id long, url string, text string"))
