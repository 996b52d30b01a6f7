"""Main text of web pages, from their markup and from what a host's pages repeat.

The markup says for most of a page whether it is article or frame. What it lets
pass is judged by the other pages of the host: the word streams of the host's
pages are compared suffix by suffix, runs of words that several pages repeat
are boilerplate, and the other runs are kept.

Where a page marks an article, the markup speaks for the text in it, so a
repeated run must also be the host's own: articles on many hosts share
quotations and agency reports, while a host's notices are on its pages only.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import batched, stored
from cartwheel.llm.words import Words, chunks

#: A run of at least so many words is boilerplate when enough pages of a host have it.
#: It may span blocks, as a menu's entries do; a heading or a common phrase is shorter.
RUN = 9
#: Pages with different text that a run must be on, however many the host has.
MIN_PAGES = 3
#: Of so many runs in a row in an article, one is compared: that with the least hash, which equal
#: stretches have in common. Runs that begin a block are always compared.
STEP = 5
#: A run in articles is a host's own if chance would put so many of the pages with it on that
#: host with a probability of at most exp(-CHANCE).
CHANCE = 20

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: Elements that end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that are never part of an article.
_FRAME = frozenset(
    "nav footer aside form menu dialog button select input canvas object audio video head".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tags may be missing; the next block ends them.
_LOOSE = frozenset("p li dt dd td th tr option".split())
#: Names of sections with readers' comments, where an article may be a comment.
_COMMENT_NAMES = frozenset(
    "comment comments commentlist comment-list comments-area comments-section disqus "
    "disqus_thread replies respond".split()
)
#: Whole names in a class, id or role that mark an element as frame.
_FRAME_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads adbox advert adverts advertisement advertising banner banners promo promotion sponsor "
    "sponsored sidebar menu navbar nav navigation breadcrumb breadcrumbs footer masthead cookie "
    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
    "subscription signup share sharing social "
    "related recommended recommendations widget toolbar pagination pager contentinfo complementary "
    "search form dialog cookie-banner cookie-notice cookie-consent site-footer page-footer "
    "site-header site-navigation main-navigation main-menu nav-menu nav-bar side-bar "
    "share-buttons social-links related-posts related-articles ad-banner ad-container".split()
)


def _attributes(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether attributes mark an element as hidden, frame, readers' comments and the main part."""
    hidden = frame = comments = main = False
    for name, value in _ATTRIBUTE.findall(text):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            hidden = True
        elif name in ("class", "id", "role"):
            names = value.split()
            frame |= not _FRAME_NAMES.isdisjoint(names)
            comments |= not _COMMENT_NAMES.isdisjoint(names)
            main |= name == "role" and value == "main"
    return hidden, frame, comments, main


def page_blocks(page: str) -> tuple[list[str], list[str]]:
    """Blocks of the page's article, and all blocks that may be text if it marks none.

    An element is known as frame by its name, or by a whole name in its class,
    id or role; these do not discard an article. Headers inside an article
    belong to it.
    """
    article: list[str] = []
    open_: list[str] = []
    held: list[str] = []
    # Open elements: name, and whether text in it is frame, is in an article and in comments.
    stack: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]

    def flush() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            _, frame, main, _ = stack[-1]
            if text and not frame:
                open_.append(text)
                if main:
                    article.append(text)

    last = 0
    for found in _MARKUP.finditer(page):
        if found.start() > last:
            held.append(page[last: found.start()])
        last = found.end()
        name = found[3]
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            held.append(" ")
            continue
        block = name in _BLOCKS
        if block:
            flush()
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    flush()
                    del stack[depth:]
                    break
            continue
        if block and stack[-1][0] in _LOOSE and (name == stack[-1][0] or stack[-1][0] == "p"):
            stack.pop()
        attributes = found[4]
        hidden, marked, talk, is_main = _attributes(attributes) if len(attributes) > 5 else (False,) * 4
        _, frame, main, comments = stack[-1]
        if name in ("article", "main") or is_main:
            # A reader's comment may be an article too; other frames end at an article.
            frame, main = hidden or comments or frame and main, True
        elif name in ("html", "body"):
            pass
        elif name in _FRAME or hidden or marked or name == "header" and not main:
            if not block:
                flush()
            frame, comments = True, comments or talk
        elif not block or name in _LOOSE:
            continue  # changes nothing for the text in it
        if name not in _EMPTY and not attributes.endswith("/>"):
            stack.append((name, frame, main, comments))
    if last < len(page):
        held.append(page[last:])
    flush()
    return article, open_


def _parsed(pages: pd.Series) -> pd.DataFrame:
    """Blocks of a page's article, or those that are left open if it marks none."""
    articles, blocks = [], []
    for page in pages:
        article, open_ = page_blocks(page or "")
        articles.append(article)
        blocks.append(None if article or not open_ else open_)
    return pd.DataFrame({"article": pd.Series(articles, dtype=object), "open": pd.Series(blocks, dtype=object)})


def _suffixes(blocks) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix of a page's words: its first word, and a hash of its first RUN words."""
    return Words([" ".join(blocks).encode()]).windows(RUN)


@batched("array<long>")
def _distinct_suffixes(pages: pd.Series) -> pd.Series:
    return pd.Series([np.unique(_suffixes(b)[1]).view(np.int64) for b in pages], dtype=object)


def _covered(blocks, common) -> list[np.ndarray]:
    """For each block, which of its words are in a run of ``common``."""
    sizes = [b.count(" ") + 1 for b in blocks]
    covered = np.zeros(sum(sizes), bool)
    if common is not None and len(common):
        at, value = _suffixes(blocks)
        for first in at[np.isin(value.view(np.int64), common)]:
            covered[first: first + RUN] = True
    return np.split(covered, np.cumsum(sizes)[:-1])


@batched("string")
def _unique_runs(pages: pd.Series, repeated: pd.Series) -> pd.Series:
    """The words of each page that are in no repeated run, joined again in their blocks."""
    texts = []
    for blocks, common in zip(pages, repeated):
        kept = []
        for block, gone in zip(blocks, _covered(blocks, common)):
            if not gone.any():
                kept.append(block)
            elif not gone.all():
                kept.append(b" ".join(w for w, g in zip(block.encode().split(), gone) if not g).decode())
        texts.append("\n\n".join(kept))
    return pd.Series(texts, dtype=object)


@batched("array<long>")
def _article_runs(pages: pd.Series) -> pd.Series:
    """Hashes of the runs inside blocks by which articles are compared: see ``STEP``."""
    found = []
    for start, texts in chunks([" ".join(blocks) for blocks in pages]):
        some = pages.iloc[start: start + len(texts)]
        words = Words([b.encode() for blocks in some for b in blocks])
        at, value = words.windows(RUN)
        block = words.text[at]
        chosen = at == words.first[block]
        if len(at) >= STEP:
            least = np.lib.stride_tricks.sliding_window_view(value, STEP).argmin(axis=1) + np.arange(len(at) - STEP + 1)
            chosen[least[block[: len(least)] == block[STEP - 1:]]] = True
        edges = np.searchsorted(block[chosen], np.cumsum([len(blocks) for blocks in some])[:-1])
        found += [np.unique(r) for r in np.split(value[chosen].view(np.int64), edges)]
    return pd.Series(found, dtype=object)


@batched("string")
def _without_notices(articles: pd.Series, own: pd.Series) -> pd.Series:
    """Each article without the blocks that mostly consist of its host's own runs.

    An article that would lose more than half of its words is kept whole: the
    host has it in several versions.
    """
    texts = []
    for blocks, runs in zip(articles, own):
        if runs is not None and len(runs):
            covered = _covered(blocks, runs)
            stays = [2 * np.count_nonzero(c) <= len(c) for c in covered]
            if 2 * sum(len(c) for c, s in zip(covered, stays) if s) >= sum(map(len, covered)):
                blocks = [b for b, s in zip(blocks, stays) if s]
        texts.append("\n\n".join(blocks))
    return pd.Series(texts, dtype=object)


def host_of(url: Column) -> Column:
    """The host in ``url`` in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _own_runs(articles: DataFrame, hosts: DataFrame) -> DataFrame:
    """Runs ``host, run`` in ``articles(host, page, article)`` that are a host's own.

    ``hosts`` has the number of pages of each host. Copies of a page count once.
    """
    total = hosts.agg(F.sum("pages")).first()[0]
    # One shuffle serves the counts per host and over all hosts. A page has a run once at most.
    spread = (
        articles.select("host", F.hash("page").alias("page"), F.explode(_article_runs("article")).alias("run"))
        .repartition("run").groupBy("run", "host").agg(F.count_distinct("page").alias("here"))
        .withColumn("all", F.sum("here").over(Window.partitionBy("run"))).where(F.col("here") >= MIN_PAGES)
    )
    share, expected = F.col("here") / F.col("all"), F.col("pages") / F.lit(total)
    elsewhere = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - expected))).otherwise(0.0)
    # Chernoff's bound for the chance of so many pages on one host.
    return spread.join(hosts, "host").where(
        (share > expected) & (F.col("all") * (share * F.log(share / expected) + elsewhere) >= CHANCE)
    ).select("host", "run")


def _marked_text(marked: DataFrame, hosts: DataFrame) -> DataFrame:
    """``page_id, url, text`` of the pages that mark an article."""
    marked = marked.withColumn("page", F.xxhash64("host", "article"))
    own = stored(_own_runs(marked, hosts))
    found = stored(
        marked.select("host", "page", F.explode(_article_runs("article")).alias("run"))
        .join(own, ["host", "run"]).groupBy("page").agg(F.collect_set("run").alias("own"))
    )
    return marked.join(found, "page", "left").select(
        "page_id", "url", _without_notices("article", "own").alias("text"))


def extract_text(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html"
) -> DataFrame:
    """Main text of every row of ``pages``.

    Returns ``page_id, url, text``. Blocks come in page order with an empty
    line between them, with character references decoded and white space in
    a block turned into single spaces. A null or empty page has an empty text;
    a null url counts as one host without a name; repeated rows each get their text.
    """
    # Parsing again takes less than keeping the articles of all pages. Spark would also parse
    # pages once more for a filter on the outcome if it could move that ahead.
    parse = F.pandas_udf(_parsed, "article array<string>, open array<string>").asNondeterministic()
    parsed = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"),
        parse(F.col(page)).alias("p")).select("page_id", "url", "host", "p.*")
    hosts = stored(pages.groupBy(host_of(F.col(url)).alias("host")).agg(F.count(F.lit(1)).alias("pages")))
    marked = _marked_text(parsed.where("open IS NULL").drop("open"), hosts)
    # Ids of rows are stable here because the table is stored.
    left_open = stored(parsed.where("open IS NOT NULL").drop("article")).withColumn(
        "row", F.monotonically_increasing_id())
    # Copies of a page are one page, or its article would pass for boilerplate.
    streams = left_open.dropDuplicates(["host", "open"]).select("host", "row", "open")
    suffixes = stored(
        streams.select("host", "row", F.explode(_distinct_suffixes("open")).alias("suffix"))
    )
    # Suffixes with an equal beginning stand next to each other in a sorted
    # array of them; grouping by that beginning finds the same neighbours.
    repeated = stored(
        suffixes.groupBy("host", "suffix").agg(F.count(F.lit(1)).alias("on_pages"))
        .where(F.col("on_pages") >= MIN_PAGES).select("host", "suffix")
    )
    found = stored(
        left_open.select("row", "host", F.explode(_distinct_suffixes("open")).alias("suffix"))
        .join(repeated, ["host", "suffix"], "left_semi")
        .groupBy("row").agg(F.collect_list("suffix").alias("repeated"))
    )
    cleaned = left_open.join(found, "row", "left").select(
        "page_id", "url", _unique_runs("open", "repeated").alias("text")
    )
    return marked.union(cleaned)
