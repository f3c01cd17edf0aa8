"""Main text of web pages by deducing each site's template.

Every page is a sequence of tokens: elements with the path and class that lead to them, and the
texts they hold. Tokens that occur equally often on each page of a host have equal occurrence
vectors and form an equivalence class. A class that spans most pages and whose tokens come in one
order on all of them is valid; valid classes, nested by their paths, make up the template. So menus
and notices that a site repeats belong to it, whatever their elements are called. What remains are
slots. The main slot is found by following, from the page's root, the template element that holds
all text that is neither template nor links; within an article it is the whole article. Only where
the template leaves a choice, in the slots, are navigation, forms, notices, adverts and comments
told by their element or class. A class only counts against an element that does not hold most of
its page's text, as wrappers are often named after a part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.session import job_dir, ship_package

#: Elements that only style the text around them.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements that never hold article text.
OUTSIDE = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object
script select style svg template textarea title""".split())
#: Words in an element's class, id or role that mark it as no part of the article.
OUTSIDE_WORDS = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment
comments consent cookie cookies disclaimer discussion disqus footer form header login masthead menu modal nav
navbar navigation newsletter notice notices notification pagination popup promo promotion related replies
respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
widget""".split())
#: Those of them that mark what readers wrote, which can be longer than the article.
REPLY_WORDS = frozenset("comment comments discussion disqus replies respond".split())
#: Words that make a header the article's own.
ARTICLE_WORDS = frozenset("article content entry post story".split())
#: Elements that no class, id or role marks as outside.
HOLDERS = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that an opening tag of the same kind ends. Any element but inline ones ends a paragraph.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Share of a host's pages a template class has to span.
TEMPLATE_PAGES = 0.5
#: An element named after a page part is a wrapper if it holds at least this share of the page's text.
MAIN_SHARE = 0.6
#: A text has to be on this many differing pages to be part of the template.
FIXED_PAGES = 3
#: A role holds only template text if that makes up this share of it.
FIXED_TEXT = 0.9
#: Text that all pages of a host share is part of its template up to this share of all text.
FIXED_SHARE = 0.3
#: Tokens on a smaller share of a host's pages are not looked at, which bounds what is known of a host.
LEAST_PAGES = 0.02
#: Templates are sent to all tasks up to this size; larger ones are joined by host.
SENT_BYTES = 16 << 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
#: The start of a tag, as opposed to a less-than sign.
_UNFINISHED = re.compile(r"<[a-z/!?]", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names that only say whether a page has a part, such as with-sidebar.
_HAVING = re.compile(r"(?<![a-z])(?:has|with|without|no)[-_][\w-]+", re.I)


def _names(rest: str) -> str:
    """The element's class, id and role values, without digits, in page order."""
    found = " ".join("".join(m) for m in _NAMES.findall(rest)) if "=" in rest else ""
    return re.sub(r"\d+", "", found)


@lru_cache(1 << 16)
def _outside_words(marks: str) -> frozenset[str]:
    """Words in an element's names that mark it as no part of the article."""
    words = {w.lower() for w in _WORD.findall(_HAVING.sub("", marks))}
    return OUTSIDE_WORDS & words - ({"header"} if words & ARTICLE_WORDS else set())


def _elements(role: str) -> list[str]:
    return [step.partition(".")[0] for step in role.split("/")]


@lru_cache(1 << 16)
def marked_steps(role: str) -> dict[str, frozenset[str]]:
    """Paths of a role's elements that are marked as outside by name, with the words that do."""
    found, path, in_article = {}, "", False
    for step in role.split("/")[1:]:
        name, _, marks = step.partition(".")
        path = f"{path}/{step}"
        words = _outside_words(marks) - ({"header"} if in_article else set())
        if words and name not in HOLDERS:
            found[path] = words
        in_article = in_article or name in ("article", "main")
    return found


def article_blocks(html: str) -> list[tuple[str, str, bool]]:
    """Blocks that can belong to an article: role path, text, and whether it is all links.

    An element marked as outside by name counts as a wrapper of the article if it holds most
    of the page's text, with paragraphs or a title in it, and no article lies elsewhere.
    """
    found = [(role, text, link) for role, text, outside, link in blocks(html) if not outside]
    if not any(marked_steps(role) for role, _, _ in found):
        return found
    titled = {path for role, _, _ in found for path in marked_steps(role)
              if not {"h1", "main"}.isdisjoint(_elements(role[len(path):]))}
    found = [b for b in found if all(path in titled or REPLY_WORDS.isdisjoint(words)
                                     for path, words in marked_steps(b[0]).items())]
    elsewhere = any(not marked_steps(role) and not {"article", "main"}.isdisjoint(_elements(role)) for role, _, _ in found)
    total, held, wrappers = 0, Counter(), set()
    for role, text, link in found:
        size = 0 if link else len(text)
        total += size
        for path in marked_steps(role):
            held[path] += size
            if (not {"h1", "main", "article", "p"}.isdisjoint(_elements(role[len(path):]))
                    and not (elsewhere and {"article", "main"}.isdisjoint(_elements(path)))):
                wrappers.add(path)
    wrappers = {path for path in wrappers if held[path] >= MAIN_SHARE * total}
    return [b for b in found if wrappers.issuperset(marked_steps(b[0]))]


def blocks(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """Text blocks of a page: role path, text, whether its elements never hold articles, and is all links.

    Text is decoded and its white space made single spaces; empty blocks are left out. End
    tags without a start are ignored, and missing ones are made up for by an outer end.
    """
    stack = [("", False)]
    names, path, outside, in_link, plain, at, text = [""], "", False, False, False, 0, []

    def flush() -> Iterator[tuple[str, str, bool, bool]]:
        nonlocal plain
        words, only_links = " ".join(unescape("".join(text)).split()), not plain
        text.clear()
        plain = False
        if words:
            yield path, words, outside, only_links

    def add(piece: str) -> None:
        nonlocal plain
        text.append(piece)
        plain = plain or not in_link and not piece.isspace() and piece != ""

    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        name = token["name"]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not token["end"]
            continue
        marks = _names(token["rest"]) if not token["end"] else ""
        marked = bool(marks) and bool(_outside_words(marks))
        if name in INLINE and not marked and not (token["end"] and name in names):
            continue
        yield from flush()
        if name in VOID:
            continue
        if token["end"]:
            if name not in names:
                continue
            while names.pop() != name:
                stack.pop()
            stack.pop()
        else:
            if names[-1] == "p" or names[-1] == name and name in SELF_CLOSING:
                names.pop()
                stack.pop()
            inside_article = any(n in ("article", "main") for n in names)
            path = f"{stack[-1][0]}/{name}" + (f".{marks.replace(' ', '.').replace('/', '.')}" if marks else "")
            own = inside_article or not ARTICLE_WORDS.isdisjoint(w.lower() for w in _WORD.findall(marks))
            out = stack[-1][1] or name in OUTSIDE or name == "header" and not own
            names.append(name)
            stack.append((path, out))
        path, outside = stack[-1]
    add(_UNFINISHED.split(html[at:], maxsplit=1)[0])
    yield from flush()


def text_token(role: str, text: str) -> int:
    """A number for a text in its place."""
    return int.from_bytes(blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def page_tokens(pages: DataFrame, html: str) -> DataFrame:
    """host, page, token, role, is_text, times, place, chars: the tokens of every page.

    ``page`` is a fingerprint of the page's text, so copies count as one page. ``times`` counts the
    texts of a role; elements around it have none of their own. Links have no chars, but titles do
    even where they are links.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, body in zip(batch["host"], batch[html].fillna("")):
                found: dict[int, list] = {}
                whole = 0
                for place, (role, text, link) in enumerate(article_blocks(body)):
                    chars = 0 if link and "h1" not in _elements(role) else len(text)
                    token = text_token(role, text)
                    whole = hash((whole, token))
                    steps = role.split("/")
                    above = ["/".join(steps[:depth]) for depth in range(2, len(steps))]
                    for path in above:
                        found.setdefault(text_token(path, ""), [path, False, 0, place, 0])
                    for name, is_text in ((text_token(role, ""), False), (token, True)):
                        seen = found.setdefault(name, [role, is_text, 0, place, 0])
                        seen[2] += 1
                        seen[4] += chars
                rows += [(host, whole, token, *seen) for token, seen in found.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "role", "is_text", "times", "place", "chars"])

    return pages.select("host", html).mapInPandas(
        tokens, "host string, page long, token long, role string, is_text boolean, times long, place long, chars long")


def choose_main(tokens: pd.DataFrame) -> tuple[str, list[str]]:
    """The path of a template's main slot, and roles that hold only links or text of the template.

    Headings in the main slot are never among these roles. tokens: role, is_text, chars, and
    template, whether the token is part of a valid class.
    """
    roles = tokens[~tokens["is_text"]]
    held = tokens[tokens["is_text"] & tokens["template"]].groupby("role")["chars"].sum()
    fixed = roles[(roles["chars"] > 0) & (roles["role"].map(held).fillna(0) >= FIXED_TEXT * roles["chars"])]
    if fixed["chars"].sum() > FIXED_SHARE * roles["chars"].sum():
        fixed = fixed[:0]  # the host's pages are copies of each other
    links = roles[(roles["chars"] == 0) & (roles["texts"] > 0)]
    dropped = set(fixed["role"]) | set(links["role"])
    mass: Counter[str] = Counter()
    for role, chars in zip(roles["role"], roles["chars"].where(~roles["role"].isin(dropped), 0)):
        steps = role.split("/")
        for depth in range(1, len(steps) + 1):
            mass["/".join(steps[:depth])] += int(chars)
    template = set(roles[roles["template"]]["role"])
    main = ""
    while True:
        inner = [p for p in template if p.rpartition("/")[0] == main and p != main
                 and p.rpartition("/")[2].partition(".")[0] not in SELF_CLOSING | {"h1", "h2", "h3", "ul", "ol", "blockquote"}]
        top = max(inner, key=lambda p: (mass[p], p), default=None)
        if top is None or mass[top] < mass[main] or not mass[top]:
            break
        main = top
    main = _with_title(_whole_article(main), roles[roles["texts"] > 0]["role"])
    return main, sorted(r for r in dropped if not (_lies_in(r, main) and HEADINGS.intersection(_elements(r[len(main):]))))


def _lies_in(role: str, path: str) -> bool:
    return role == path or role.startswith(path + "/")


def _with_title(main: str, roles: Iterable[str]) -> str:
    """The main slot, or the element around it that holds its title where the slot has none.

    A first heading right in the body is the site's name if the slot has headings of its own.
    """
    def top(names: Iterable[str]) -> str:
        return min(HEADINGS.intersection(names), default="h9")

    roles = list(roles)
    own = top(n for role in roles if _lies_in(role, main) for n in _elements(role[len(main):]))
    around = main.rpartition("/")[0]
    while around and not {"article", "main"}.intersection(_elements(main)):
        beside = top(_elements(role[len(around):])[1] for role in roles if role.startswith(around + "/"))
        if beside in ("h1", "h2") and beside < own and (own == "h9" or _elements(around)[-1] not in ("html", "body")):
            return around
        around = around.rpartition("/")[0]
    return main


def _whole_article(path: str) -> str:
    """The outermost article or main element on a path, or the path if it has none."""
    steps, names = path.split("/"), _elements(path)
    return "/".join(steps[:min((names.index(n) for n in ("article", "main") if n in names), default=len(steps)) + 1])


def template_tokens(tokens: DataFrame) -> DataFrame:
    """host, token, role, is_text, chars, texts, template: the tokens of each host, and which are its template's.

    A token's vector over all pages of a host is kept as a sum of hashes of page and number, so no
    host's pages ever come together in one task. Tokens with equal vectors are a class. Those that
    have the same place in it on every page are in order; two make a class valid.
    """
    tokens = tokens.groupBy("host", "page", "token").agg(*[F.max(c).alias(c) for c in ("role", "is_text", "times", "place", "chars")])
    pages = tokens.groupBy("host").agg(F.count_distinct("page").alias("host_pages"))
    vectors = tokens.groupBy("host", "token").agg(
        F.sum(F.xxhash64("page", "times").bitwiseAND(F.lit((1 << 31) - 1))).alias("vector"), F.count("*").alias("pages"),
        F.max("role").alias("role"), F.max("is_text").alias("is_text"), F.sum("chars").alias("chars"), F.sum("times").alias("texts"))
    vectors = vectors.join(pages, "host").where(F.col("pages") >= LEAST_PAGES * F.col("host_pages"))
    spanning = vectors.where((F.col("pages") >= TEMPLATE_PAGES * F.col("host_pages"))
                             & (~F.col("is_text") | (F.col("pages") >= FIXED_PAGES))).select("host", "token", "vector")
    place = F.row_number().over(Window.partitionBy("host", "page", "vector").orderBy("place", "is_text", "role", "token"))
    ordered = (tokens.select("host", "page", "token", "place", "is_text", "role").join(spanning, ["host", "token"])
               .withColumn("rank", place).groupBy("host", "vector", "token")
               .agg((F.min("rank") == F.max("rank")).alias("steady")).where("steady"))
    valid = ordered.groupBy("host", "vector").agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    template = ordered.join(valid, ["host", "vector"]).select("host", "token", F.lit(True).alias("template"))
    return vectors.where(~F.col("is_text") | (F.col("pages") >= FIXED_PAGES)).join(template, ["host", "token"], "left").select(
        "host", "token", "role", "is_text", "chars", "texts", F.coalesce("template", F.lit(False)).alias("template"))


def deduce_templates(pages: DataFrame, html: str = "html") -> DataFrame:
    """host, main, fixed: each host's template (see choose_main). ``pages`` has a host column."""
    spark = pages.sparkSession
    ship_package(spark)
    folder = job_dir(spark, "templates")
    page_tokens(pages, html).write.parquet(f"{folder}/tokens")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        main, fixed = choose_main(group)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "main": [main], "fixed": [fixed]})

    (template_tokens(spark.read.parquet(f"{folder}/tokens")).groupBy("host")
     .applyInPandas(choose, "host string, main string, fixed array<string>").write.parquet(f"{folder}/hosts"))
    return spark.read.parquet(f"{folder}/hosts")


def article_text(html: str, main: str, fixed: set[str]) -> str:
    """Text of the main slot; on a page without that slot, of all that is not left out."""
    inside, anywhere = [], []
    for role, text, _ in article_blocks(html):
        if role not in fixed:
            anywhere.append(text)
            if role == main or role.startswith((main + "/", main + ".")):
                inside.append(text)
    return " ".join(inside or anywhere)


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add text, the page's main text, and n_chars, its code points.

    Pages of one host share a template; those without a host in their URL share one too. A
    null or empty page has an empty text. Repeated rows are pages of their own. Columns of
    ``pages`` named text or n_chars are replaced.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    templates = deduce_templates(pages.select(host.alias("host"), F.col(html).alias("html")))
    size = templates.agg(F.sum(F.length("main") + F.length(F.concat_ws("", "fixed")) + 100)).first()[0] or 0
    known = templates.select(F.struct("host", "main", "fixed").alias("_template"))

    @F.pandas_udf("string")
    def text(html: pd.Series, main: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([article_text(h or "", m or "", set(f if f is not None else ()))
                          for h, m, f in zip(html, main, fixed)], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars")]
    return (pages.join(F.broadcast(known) if size <= SENT_BYTES else known, host == F.col("_template.host"), "left")
            .select(*kept, text(F.col(html), *[F.col(f"_template.{c}") for c in ("main", "fixed")]).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
