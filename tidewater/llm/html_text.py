"""Main text of web pages, from their markup and from what their host repeats.

Markup settles most blocks: those in an article are text, and those in menus,
headers, footers, sidebars, notices, adverts and forms are not.  The token
streams of a host's distinct pages are then joined and sorted as a suffix array;
long runs that a share of the pages have are boilerplate, and only the other runs
are kept.  Pages with an article are compared with each other, and so are those
without.  Large hosts have several suffix arrays.  A run that a share of all pages
has is as frequent in one of them at least, so only such runs are counted in all.
"""

from __future__ import annotations

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land

# Tokens that a run of boilerplate has at least.
RUN = 10
# Share of a host's distinct pages that have a run of boilerplate, and the least
# number of pages.  Menus and footers are on most pages; a sentence that many
# pages quote is not.
SHARE = 0.5
LEAST_PAGES = 3
# Share of an article that boilerplate can make up.  Articles that the host repeats
# beyond that are near copies of each other, and stay as they are.
MOST = 0.5
# Distinct pages of one host that share a suffix array, on average.
SHARD = 512

# Elements whose content is never text of the page.
_SILENT = {"script", "style", "noscript", "template", "head", "title", "svg", "math", "iframe", "object", "canvas",
           "select", "textarea", "button", "datalist", "audio", "video"}
_BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
_MAIN = {"article", "main"}
# Elements without content of their own, and those that start a new block.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
           "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
           "header", "hgroup", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
           "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# A class, id or role that marks boilerplate.  The whole name counts: "site-footer"
# and "ad-slot-2" are boilerplate, "no-sidebar" and "search-results" are not.
_HINT_WORD = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo[a-z]*|related|replies|respond|search|share|sharing|sidebar|social|"
    r"sponsor[a-z]*|subscribe|toolbar|widget|complementary|contentinfo)")
_BESIDE = r"(?:site|page|main|global|top|bottom|primary|secondary|bar|box|buttons?|form|links|list|slot|unit|\d+)"
_HINT = re.compile(rf"(?<!\S)(?:{_BESIDE}[_-]+)*{_HINT_WORD}(?:[_-]+(?:{_HINT_WORD}|{_BESIDE}))*(?!\S)", re.I)
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+)))?")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)


def _attributes(text: str) -> dict[str, str]:
    """Attributes of a tag; the first of a name counts."""
    return {name.lower(): "".join(value) for name, *value in reversed(_ATTRIBUTE.findall(text))}


def _hidden(marks: dict[str, str]) -> bool:
    return ("hidden" in marks or marks.get("aria-hidden", "").lower() == "true"
            or bool(_NO_DISPLAY.search(marks.get("style", ""))))


def blocks(page: str | None) -> list[tuple[str, bool]]:
    """Text blocks of a page in order, and whether markup settles that they
    are main text.  Blocks that markup settles as boilerplate are left out.

    A class, id or role drops an element, also with articles inside: comments are
    often marked up as such.  If no text of an article or main element is left
    then, the elements around those are kept."""
    page = page or ""
    # Pieces of text with the number of their innermost hinted element, and whether they are main text.
    pieces: list[tuple[list[tuple[str, int]], bool]] = []
    # For every hinted element, whether it holds an article or main element; 0 stands for none.
    holds = [True]
    # Open elements: name, whether their content is dropped or main text, and the innermost hinted element.
    stack: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    parts: list[tuple[str, int]] = []

    def close_block():
        nonlocal parts
        if parts:
            pieces.append((parts, stack[-1][2]))
            parts = []

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if not stack[-1][1]:
            parts.append((page[at:end], stack[-1][3]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _BLOCKS or name in _SILENT:
            close_block()
        elif name == "br":
            parts.append((" ", stack[-1][3]))
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name in _SILENT:
            # The content may look like markup, so only the element's own end closes it.
            stop = re.compile(rf"</{re.escape(name)}\s*>" + ("|<body" if name == "head" else ""), re.I).search(page, at)
            at = (stop.start() if stop[0].lower() == "<body" else stop.end()) if stop else len(page)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name == "p" and stack[-1][0] == "p":
                stack.pop()
            _, dropped, main, hinted = stack[-1]
            marks = _attributes(tag[3]) if tag[3] else {}
            dropped = dropped or name in _BOILERPLATE or _hidden(marks)
            if name in _MAIN:
                for *_, holder in stack:
                    holds[holder] = True
            elif marks and name not in ("html", "body") and _HINT.search(
                    " ".join(marks.get(a, "") for a in ("class", "id", "role"))):
                hinted = len(holds)
                holds.append(False)
            stack.append((name, dropped, main or name in _MAIN, hinted))
    close_block()
    found = []
    for stays in ([True] + [False] * (len(holds) - 1), holds):
        joined = ((html.unescape("".join(t for t, hinted in parts if stays[hinted])), main) for parts, main in pieces)
        found = [(" ".join(text.split()), main) for text, main in joined if text.strip()]
        if any(main for _, main in found):
            return [b for b in found if b[1]]
    return found


def _left(pages: list[list[str]]) -> np.ndarray:
    """For every token of the joined pages, how many its page has from there on."""
    return np.concatenate([np.arange(len(p), 0, -1) for p in pages] or [np.zeros(0, np.int64)])


def _sorted_runs(pages: list[list[str]], run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array of the joined pages by the first ``run`` tokens: where runs
    start, which group of equal runs each is in, and how many pages have each group."""
    owner = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    names = {t: i for i, t in enumerate(dict.fromkeys(t for p in pages for t in p))}
    rank = np.array([names[t] for p in pages for t in p], np.int64)
    left = _left(pages)
    # Prefix doubling sorts all suffixes by their first ``run`` tokens.
    size = 1
    while size < run and len(rank):
        step = min(size, run - size)
        after = np.full(len(rank), -1)
        after[:-step] = rank[step:] if step < len(rank) else []
        after[left <= step] = -1 - np.flatnonzero(left <= step)
        _, rank = np.unique(rank * (2 * len(rank) + 2) + after + len(rank) + 1, return_inverse=True)
        size += step
    order = np.lexsort((owner, rank))
    order = order[left[order] >= run]
    # Sorted by page within a group, so every change of page is one page more.
    fresh = np.diff(rank[order], prepend=-1) != 0
    group = np.cumsum(fresh) - 1
    return order, group, np.bincount(group, fresh | (np.diff(owner[order], prepend=-1) != 0)).astype(np.int64)


def _covered(pages: list[list[str]], starts: np.ndarray, run: int) -> list[np.ndarray]:
    """For every page's tokens, which of them lie in a run from ``starts``."""
    sizes = [len(p) for p in pages]
    covered = np.zeros(sum(sizes), bool)
    for k in range(run):
        covered[starts + k] = True
    return np.split(covered, np.cumsum(sizes)[:-1]) if pages else []


def shared_runs(pages: list[list[str]], run: int = RUN, least: int = 2) -> list[np.ndarray]:
    """For every page's tokens, which of them lie in a run of ``run`` tokens
    that at least ``least`` pages have."""
    order, group, holders = _sorted_runs(pages, run)
    return _covered(pages, order[holders[group] >= least], run)


def run_hashes(host: str, pages: list[list[str]], starts: np.ndarray, run: int = RUN) -> np.ndarray:
    """Hashes of a host's runs from ``starts``, the same in every process."""
    def number(text: str) -> int:
        return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little")

    names = {t: number(t) for t in {t for p in pages for t in p}}
    tokens = np.array([names[t] for p in pages for t in p], np.uint64)
    out = np.full(len(starts), number(host), np.uint64)
    for k in range(run):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + tokens[starts + k]
    return out.view(np.int64)


def _unique_text(found: list[str], covered: np.ndarray) -> str:
    """Blocks without their covered tokens, joined by line breaks."""
    out, at = [], 0
    for block in found:
        tokens = block.split(" ")
        kept = " ".join(t for t, c in zip(tokens, covered[at:at + len(tokens)]) if not c)
        at += len(tokens)
        if kept:
            out.append(kept)
    return "\n".join(out)


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    White space inside a block becomes one space, and blocks are joined by one
    line break in page order.  Null and empty pages have an empty text.  Hosts
    are compared without regard to case; pages without a host are compared with
    each other.  Pages with equal text count as one, and a run of ``RUN`` tokens
    is boilerplate if ``SHARE`` of the host's distinct pages have it, but
    ``LEAST_PAGES`` at least.  An article stays whole if more than ``MOST`` of it
    would go.  An empty table gives an empty result; other columns are ignored.
    """
    begin(pages.sparkSession)

    def parse(batches):
        # Pages that this task had before count once, so a page with many copies fills no group.
        seen = set()
        for batch in batches:
            rows = []
            for host, page in zip(batch[2].to_pylist(), batch[3].to_pylist()):
                found = blocks(page)
                text, article = "\n".join(t for t, _ in found), all(main for _, main in found)
                digest = hashlib.blake2b(f"{host}\n{article}\n{text}".encode("utf-8", "replace"), digest_size=16).digest()
                # Compressed one by one, as texts are shuffled too.
                rows.append((zlib.compress(text.encode("utf-8", "replace")), article, digest, text != "" and digest not in seen))
                seen.add(digest)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.bool_(), pa.binary(), pa.bool_()))]
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns],
                                                 ["page_id", "url", "host", "text", "article", "digest", "fresh"])

    url = F.col(url_col).cast("string")
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#:]+)", 1), F.lit("")))
    parsed = land(pages.select(F.col(id_col).cast("long"), url, host, F.col(html_col).cast("string")).mapInArrow(
        parse, "page_id long, url string, host string, text binary, article boolean, digest binary, fresh boolean"),
        "html_text")
    compared = ["host", "article"]
    shard = [*compared, "shard"]
    fresh = parsed.where("fresh")
    # At most one row for every SHARD pages.
    large = F.broadcast(fresh.groupBy(compared).agg(F.countDistinct("digest").alias("pages")).where(F.col("pages") > SHARD))
    shards = F.coalesce(F.ceil(F.col("pages") / SHARD), F.lit(1))

    def dealt(rows):
        """The distinct pages of ``rows`` by shard; their texts are shuffled once."""
        return (rows.join(large, compared, "left").withColumn("shard", F.pmod(F.xxhash64("digest"), shards))
                .select(*shard, "pages", "digest", "text").repartition(*shard).dropDuplicates([*shard, "digest"]).groupBy(shard))

    def tokens(table):
        return [zlib.decompress(t).decode().replace("\n", " ").split(" ") for t in table["text"].to_pylist()]

    def runs(table, found, **columns):
        same = {c: pa.array([table[c][0].as_py()] * len(found), table[c].type) for c in (*compared, "pages")}
        return pa.table({**same, "run": pa.array(found, pa.int64()), **columns})

    def frequent(table):
        own = tokens(table)
        order, group, holders = _sorted_runs(own, RUN)
        first = order[np.diff(group, prepend=-1) != 0]
        least = math.ceil(len(own) * SHARE)
        if table["pages"][0].as_py() is None:
            least = max(least, LEAST_PAGES)
        return runs(table, run_hashes(table["host"][0].as_py(), own, first[holders >= least]))

    def count(table, likely):
        if not len(table) or not len(likely):
            return pa.table({f.name: pa.array([], f.type) for f in counted_schema})
        own = tokens(table)
        starts = np.flatnonzero(_left(own) >= RUN)
        hashes = run_hashes(table["host"][0].as_py(), own, starts)
        page = np.repeat(np.arange(len(own)), [len(p) for p in own])[starts]
        known = np.isin(hashes, likely["run"].to_numpy())
        held = np.unique(np.stack([hashes[known], page[known]]), axis=1)[0]
        found, holders = np.unique(held, return_counts=True)
        return runs(table, found, holders=pa.array(holders, pa.int64()))

    schema = "host string, article boolean, pages long, run long"
    counted_schema = pa.schema([("host", pa.string()), ("article", pa.bool_()), ("pages", pa.int64()), ("run", pa.int64()),
                                ("holders", pa.int64())])
    found = land(dealt(fresh).applyInArrow(frequent, schema), "html_text")
    likely = found.where("pages IS NOT NULL").distinct()
    counted = dealt(fresh.join(F.broadcast(likely.select(compared).distinct()), compared, "left_semi")).cogroup(
        likely.withColumn("shard", F.explode(F.sequence(F.lit(0), shards - 1))).groupBy(shard)).applyInArrow(
        count, schema + ", holders long")
    common = counted.groupBy(*compared, "pages", "run").agg(F.sum("holders").alias("holders")).where(
        F.col("holders") >= F.ceil(F.col("pages") * SHARE))
    # Landed, so that Spark knows its size: as long as it is small, no text is shuffled for the join.
    common = land(found.where("pages IS NULL").select(*compared, "run").union(common.select(*compared, "run"))
                  .groupBy(compared).agg(F.collect_set("run").alias("runs")), "html_text")

    def clean(batches):
        for batch in batches:
            texts = [zlib.decompress(t).decode() for t in batch[2].to_pylist()]
            for at in np.flatnonzero(batch[5].is_valid().to_numpy(zero_copy_only=False)).tolist():
                own = [texts[at].replace("\n", " ").split(" ")]
                starts = np.flatnonzero(_left(own) >= RUN)
                known = np.isin(run_hashes(batch[3][at].as_py(), own, starts), batch[5][at].values.to_numpy())
                covered = _covered(own, starts[known], RUN)[0]
                if not batch[4][at].as_py() or covered.mean() <= MOST:
                    texts[at] = _unique_text(texts[at].split("\n"), covered)
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return parsed.join(common, compared, "left").select("page_id", "url", "text", *compared, "runs").mapInArrow(
        clean, "page_id long, url string, text string")
