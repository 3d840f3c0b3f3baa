"""Main text of web pages, by deducing the template that the pages of a host share.

Tokens are the opening tags and text blocks of a page, each with its path of elements. The
occurrence vector of a token lists how often each page of the host has it. Tokens with equal
vectors come from the same place in the program that wrote the pages, so they form a class;
a class that many pages share, in one order, is part of the template. What lies between
template tokens are slots. The article is the text of all slots but menus, whose text is links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookloom.llm.url_verdicts import address_parts
from bookloom.runtime import ship_package
from bookloom.session import materialize

#: A template token is on so many pages of its host at least, and on half of them.
MIN_PAGES = 3
#: A slot is a menu where this share of its text is in links.
MENU_SHARE = 0.8

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold article text.
ASIDE = set("head title nav footer aside script style noscript template dialog menu button select textarea iframe object svg canvas audio video".split())
ARTICLE = {"article", "main"}
#: The path of a heading.
HEADING = re.compile(r"/h[1-6](\.[^/]*)?$")
#: Words in a class or id that mark menus, adverts, notices, comments and the like.
ASIDE_WORDS = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright
 disclaimer disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted
 recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Such a word says that the element only has the thing beside it, as in ``with-sidebar``.
BESIDE = {"has", "no", "with", "without"}
#: Words that only say what an element is for the layout, as in ``comments-area``.
LAYOUT = set("area block body box container content inner item list outer section thread wrap wrapper".split())
HEADINGS = {f"h{n}" for n in range(1, 7)}
#: What a page's head may hold; anything else ends it, with or without an end tag.
HEAD = set("base head link meta noscript script style template title".split())
#: Opening one of these closes those named, as far as the last element listed: end tags may be left out.
CLOSES = {
    "li": (["li"], {"ul", "ol", "menu"}), "dt": (["dt", "dd"], {"dl"}), "dd": (["dt", "dd"], {"dl"}),
    "td": (["td", "th"], {"table"}), "th": (["td", "th"], {"table"}), "tr": (["td", "th", "tr"], {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (["td", "th", "tr", "thead", "tbody", "tfoot"], {"table"}))}
#: Longer paths keep a hash of their front part, so that deep nesting takes no more room.
LONGEST_PATH = 500
#: The path of an element with a name that may mark such a thing.
NAMED = rf"[.]({'|'.join(sorted(ASIDE_WORDS))})([.][^/]*)?$"


class Page(HTMLParser):
    """Reads a page into ``blocks`` of text and ``opened`` elements, in page order.

    A block is (path, text, in an article, share of it in links, names). Text in elements that
    never hold articles is left out, and so are forms, unless the page has most of its text in
    one. Inside an article a class or id alone is no proof: ``names`` lists the places in
    ``named`` of the elements around the block that have a telling one. Missing end tags are made up for as browsers do for paragraphs
    and list items; inline elements neither end a block nor put a space into it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str, bool, float, tuple[int, ...]]] = []
        self.forms: list[int] = []  # how many forms are around each block
        self.opened: list[str] = []
        self.named: list[tuple[str, bool]] = []  # path, whether the name has no other words
        # tag, path, left out, in an article, names, forms
        self.stack: list[tuple[str, str, bool, bool, tuple[int, ...], int]] = [("", "", False, False, (), 0)]
        self.text: list[str] = []
        self.links, self.linked = 0, 0
        self.in_head = False
        self.feed(html)
        self.close()
        self.end_block()
        inside = sum(len(block[1]) for block, forms in zip(self.blocks, self.forms, strict=True) if forms == 1)
        most = 2 * inside > sum(len(block[1]) for block in self.blocks)
        self.blocks = [block for block, forms in zip(self.blocks, self.forms, strict=True) if forms <= most]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        _, path, aside, article, names, forms = self.stack[-1]
        if text and not aside:
            self.blocks.append((path, text, article, self.linked / len(text.replace(" ", "")), names))
            self.forms.append(forms)
        self.text, self.linked = [], 0

    def leave(self, tag: str, within: set[str]) -> None:
        """Close the innermost open ``tag``, unless an element of ``within`` is inside of it or none is open."""
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                del self.stack[depth:]
                return
            if self.stack[depth][0] in within:
                return

    def leave_head(self) -> None:
        self.end_block()
        self.leave("head", set())
        self.in_head = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        given = {k: v or "" for k, v in attrs}
        words = re.findall(r"[a-z]+", f"{given.get('class', '')} {given.get('id', '')}".lower())
        article = self.stack[-1][3]
        role = given.get("role", "").lower()
        form = tag == "form" or role == "form"
        # An article inside of an article may be a reader's comment on it.
        plain = HEADINGS | {"html", "body", "form", "header", "main"} | (set() if article else ARTICLE)
        named = tag not in plain and bool(ASIDE_WORDS & set(words)) and not BESIDE & set(words)
        marked = (tag in ASIDE or (tag == "header" and not article) or role in ASIDE_ROLES or "hidden" in given or (named and not article))
        if tag in VOID:
            self.text.append(" ")
            return
        if tag in INLINE and not (marked or named or form):
            return
        self.end_block()
        if self.in_head and tag not in HEAD:
            self.leave_head()
        if tag not in INLINE:
            self.leave("p", {"div", "article", "main", "section", "td", "li", "blockquote"})
        closed, within = CLOSES.get(tag, ((), set()))
        for other in closed:
            self.leave(other, within)
        _, path, aside, article, names, forms = self.stack[-1]
        if tag == "body":
            aside = False
        if len(path) > LONGEST_PATH:
            path = xxhash.xxh64_hexdigest(path)
        path = path if tag in ("p", *INLINE) and not named else f"{path}/{'.'.join([tag, *words])}"
        if named and article:
            names = (*names, len(self.named))
            self.named.append((path, set(words) <= ASIDE_WORDS | LAYOUT))
        self.stack.append((tag, path, aside or marked, article or tag in ARTICLE, names, forms + form))
        self.opened.append(path)
        self.in_head |= tag == "head"

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in VOID:
            self.text.append(" ")
        elif tag not in INLINE or any(open_tag == tag for open_tag, *_ in self.stack):
            self.end_block()
            self.leave(tag, set())

    def handle_data(self, data: str) -> None:
        if self.in_head and self.stack[-1][0] == "head" and data.strip():
            self.leave_head()
        self.text.append(data)
        if self.links:
            self.linked += len("".join(data.split()))


def _key(path: str, text: str) -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


TOKEN = "host string, page long, path string, text long, times int, place int, chars long, linked double"


def _tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct tokens of each page; ``text`` is null for tags, and the page itself is the empty path."""
    for frame in frames:
        rows = []
        for host, html in zip(frame["host"], frame["html"], strict=True):
            page, name = Page(html), xxhash.xxh64_intdigest(html) - (1 << 63)
            rows.append((host, name, "", None, 1, 0, 0, 0.0))
            tags = Counter(page.opened)
            rows += [(host, name, path, None, n, place, 0, 0.0) for place, (path, n) in enumerate(tags.items())]
            keys = Counter(_key(path, text) for path, text, *_ in page.blocks)
            seen = {_key(path, text): (path, place, len(text), len(text) * linked) for place, (path, text, _, linked, _) in enumerate(page.blocks)}
            rows += [(host, name, path, key, keys[key], *found) for key, (path, *found) in seen.items()]
        names = ["host", "page", "path", "text", "times", "place", "chars", "linked"]
        out = pd.DataFrame(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), dtype="object")
        yield out.assign(text=out["text"].astype("Int64"))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """One row per host of ``pages`` (``host``, ``html``): ``template``, the keys of its fixed text
    blocks, ``menus``, the paths whose varying text is links, and ``asides``, the paths of elements
    that have a telling name and a fixed place. Hosts of few pages have none of them.

    Occurrence vectors are summed up as hashes of (page, times), so that no task ever holds the
    pages of a host. A class is valid if it has a tag and if ordering its tokens by their first
    or by their last place on any page gives the same order. A page that a host has under several
    urls counts once, or else its article would be on as many pages as the template is.
    """
    ship_package()
    per_page = pages.where("host <> '' AND html <> ''").select("host", "html").distinct().mapInPandas(_tokens, TOKEN)
    tokens = materialize(per_page.groupBy("host", "path", "text").agg(
        F.count("*").alias("pages"), F.sum(F.pmod(F.xxhash64("page", "times"), F.lit(1 << 32))).alias("vector"),
        F.min("place").alias("low"), F.max("place").alias("high"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")), "tokens")
    hosts = materialize(tokens.where("path = '' AND text IS NULL").select("host", F.col("pages").alias("all_pages")), "hosts")
    counted = tokens.where("path <> ''").join(hosts, "host")
    fixed = (F.col("pages") >= MIN_PAGES) & (2 * F.col("pages") >= F.col("all_pages"))

    def ordered(kind: str) -> Column:
        texts = F.filter("members", lambda m: m["text"].isNotNull() if kind == "text" else m["text"].isNull())
        return F.forall(texts, lambda m: ~F.exists(texts, lambda o: (o["low"] < m["low"]) & (o["high"] > m["high"])))

    classes = counted.where(fixed).groupBy("host", "pages", "vector").agg(
        F.collect_list(F.struct("low", "high", "path", "text")).alias("members"))
    valid = classes.where(F.exists("members", lambda m: m["text"].isNull())).where(ordered("text") & ordered("tag"))
    template = valid.select("host", F.explode("members.text").alias("text")).where("text IS NOT NULL").groupBy("host").agg(
        F.sort_array(F.collect_list("text")).alias("template"))

    linked = counted.where(~fixed & F.col("text").isNotNull()).groupBy("host", "path").agg(
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked")).where(F.col("linked") >= MENU_SHARE * F.col("chars"))
    menus = linked.groupBy("host").agg(F.collect_list("path").alias("menus"))
    asides = counted.where(fixed & F.col("text").isNull() & F.col("path").rlike(NAMED)).groupBy("host").agg(
        F.collect_list("path").alias("asides"))

    def known(paths: str) -> Column:
        return F.when(F.col("all_pages") >= MIN_PAGES, F.coalesce(paths, F.array().cast("array<string>"))).alias(paths)

    return hosts.join(template, "host", "left").join(menus, "host", "left").join(asides, "host", "left").select(
        "host", "template", known("menus"), known("asides"))


def _asides(page: Page, asides: list[str] | None) -> set[int]:
    """The places in ``page.named`` of the elements that are what their name says.

    Their links prove it, or their fixed place on the host; without the host's ``asides``, a
    name of telling words only has to do.
    """
    chars, linked = Counter(), Counter()
    for _, text, _, share, names in page.blocks:
        for name in names:
            chars[name] += len(text)
            linked[name] += len(text) * share
    fixed = None if asides is None else set(asides)
    return {name for name in chars if 2 * linked[name] >= chars[name]
            or (page.named[name][1] and (fixed is None or page.named[name][0] in fixed))}


def _menus(blocks: list[tuple[str, str, bool, float, tuple[int, ...]]]) -> set[str]:
    """The paths whose text is links on this page."""
    chars, linked = Counter(), Counter()
    for path, text, _, share, _ in blocks:
        chars[path] += len(text)
        linked[path] += len(text) * share
    return {path for path in chars if linked[path] >= MENU_SHARE * chars[path]}


def article_text(html: str | None, template: list[int] | None, menus: list[str] | None, asides: list[str] | None = None) -> str:
    """The article of one page, its blocks joined by spaces; empty if there is none.

    Template text and menus are left out, and what is left are the slots. Elements that declare
    an article bound it if they hold most of that text; else they are teasers beside it. Headings
    stay, and so do links where nothing else is left. Without the host's ``menus`` the page alone
    tells them. Where most of a declared article is on the host's other pages too, these are
    versions of one article and not a template: then all of it stays.
    """
    if not html:
        return ""
    page = Page(html)
    left_out = _asides(page, asides) if page.named else set()
    blocks = [block for block in page.blocks if left_out.isdisjoint(block[4])]
    fixed = set() if template is None else set(template)
    listed = _menus(blocks) if menus is None else set(menus)
    free = [(path, text, linked) for path, text, _, linked, _ in blocks if _key(path, text) not in fixed]
    own = [text for path, text, linked in free if linked < MENU_SHARE or path not in listed or HEADING.search(path)]
    declared = [(path, text) for path, text, article, *_ in blocks if article]
    whole = " ".join(text for _, text in declared)
    if declared and 2 * len(whole) >= len(" ".join(own)):
        varying = " ".join(text for path, text in declared if _key(path, text) not in fixed)
        return varying if 2 * len(varying) >= len(whole) else whole
    return " ".join(own or [text for _, text, _ in free])


def extract_articles(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (empty for null and empty pages) and ``n_chars``.
    Pages without a host, and hosts with few pages, have no template: their own tags and
    links decide. Repeated rows give repeated results.
    """
    ship_package()
    placed = pages.select("page_id", "url", "html", address_parts(F.col("url"))["host"].alias("host"))
    templates = materialize(deduce_templates(placed), "templates")

    @F.pandas_udf("string")
    def article(html: pd.Series, template: pd.Series, menus: pd.Series, asides: pd.Series) -> pd.Series:
        return pd.Series([article_text(*row) for row in zip(html, template, menus, asides, strict=True)], dtype="object")

    found = placed.join(templates, "host", "left").select("page_id", "url", article("html", "template", "menus", "asides").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
