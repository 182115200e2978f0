"""Main text of web pages, with a host's repeated boilerplate removed.

The visible blocks of a host's pages are joined into one token stream. A suffix
array over it shows every long run of tokens that stands on several pages: menus,
notices and other boilerplate. A large host's pages are dealt over several such
arrays, and runs that stand in different ones are matched by their hashes. What the markup says is then taken into account:
article text stays even if other pages quote it, and text marked as menu, advert
or the like goes even if it is unique.
"""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.shingles import mix, shingle_hashes
from starforge.llm.tasks import StoredTable, use_small_batches

REPEATED_TOKENS = 8
SHARD_PAGES = 400
BROADCAST_HOSTS = 50_000

ARTICLE, OPEN, MARGIN = "article", "open", "margin"

_HIDDEN = frozenset("script style noscript template head title iframe svg object select option datalist".split())
_MARGINS = frozenset("nav footer aside form button dialog menu textarea label fieldset".split())
_CONTENT = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var img wbr br".split()
)
# Words of class and id values, and values of role, that mark text beside the article
_MARKS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices "
    "alert sidebar menu nav navbar navigation breadcrumb breadcrumbs comment comments replies share "
    "social related newsletter subscribe popup modal footer complementary contentinfo search".split()
)


class _Blocks(HTMLParser):
    """Collects visible text by block, each with the role that the markup gives it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, list[str]]] = []
        self.open_tags: list[tuple[str, str | None]] = [("", OPEN)]
        self.fresh = True

    def _role(self, tag: str, attrs: list) -> str | None:
        outer = self.open_tags[-1][1]
        if outer is None or tag in _HIDDEN:
            return None
        marked = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        words = set(marked.replace("-", " ").replace("_", " ").split())
        if outer == MARGIN or tag in _MARGINS or words & _MARKS:
            return MARGIN
        if tag == "header" and outer == OPEN or "header" in words and tag == "div":
            return MARGIN
        return ARTICLE if tag in _CONTENT else outer

    def handle_starttag(self, tag, attrs):
        self.fresh |= tag not in _INLINE
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID:
            self.open_tags.append((tag, self._role(tag, attrs)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.fresh |= tag not in _INLINE
        for k in range(len(self.open_tags) - 1, 0, -1):
            if self.open_tags[k][0] == tag:
                del self.open_tags[k:]
                break

    def handle_data(self, data):
        role = self.open_tags[-1][1]
        if role is None:
            return
        if self.fresh or self.blocks[-1][0] != role:
            self.blocks.append((role, []))
            self.fresh = False
        self.blocks[-1][1].append(data)


def page_blocks(html: str | None) -> list[dict]:
    """The blocks of a page with ``role`` and ``text``; white space is single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    texts = ((role, " ".join("".join(parts).split())) for role, parts in parser.blocks)
    return [{"role": role, "text": text} for role, text in texts if text]


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray, length: int = REPEATED_TOKENS) -> np.ndarray:
    """Which tokens lie in a run of ``length`` tokens that stands on at least two pages.

    Suffixes are sorted by their first ``length`` tokens (a power of two) with
    prefix doubling; equal neighbours from different pages are repeats.
    """
    n = tokens.size
    covered = np.zeros(n + 1, dtype=np.int64)
    if n < length:
        return covered[:n] > 0
    ranks, span = tokens.astype(np.int64), 1
    while span < length:
        following = np.full(n, -1, dtype=np.int64)
        following[:-span] = ranks[span:]
        ranks = np.unique(ranks * (n + 2) + following + 1, return_inverse=True)[1]
        span *= 2
    whole = np.flatnonzero(pages[: n - length + 1] == pages[length - 1 :])  # within one page
    suffixes = whole[np.argsort(ranks[whole], kind="stable")]
    first = np.flatnonzero(np.diff(ranks[suffixes], prepend=-1))
    if not first.size:
        return covered[:n] > 0
    sizes = np.diff(first, append=suffixes.size)
    lowest = np.minimum.reduceat(pages[suffixes], first)
    highest = np.maximum.reduceat(pages[suffixes], first)
    starts = suffixes[np.repeat(lowest != highest, sizes)]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + length, -1)
    return np.cumsum(covered[:n]) > 0


def run_hashes(blocks: list[dict], length: int = REPEATED_TOKENS) -> np.ndarray:
    """One hash for each run of ``length`` tokens of a page, in page order."""
    words = [word for block in blocks for word in block["text"].split(" ")]
    if len(words) < length:
        return np.empty(0, dtype=np.int64)
    tokens = mix(pd.util.hash_array(np.array(words, dtype=object)))
    return shingle_hashes(tokens, length).view(np.int64)


def _needs_repeats(blocks: list[dict]) -> bool:
    """Whether a page's text depends on what its host repeats: it has text, but no article."""
    roles = {block["role"] for block in blocks}
    return OPEN in roles and ARTICLE not in roles


def _extract(pages: pd.DataFrame) -> pd.DataFrame:
    """Main texts of a host's pages; ``runs`` are hashes of runs that the host repeats, if there are several shards."""
    blocks = [
        (number, block["role"], block["text"].split(" "))
        for number, found in enumerate(pages["blocks"])
        for block in found
    ]
    lengths = np.array([len(words) for _, _, words in blocks], dtype=np.int64)
    tokens = pd.factorize(np.array([w for *_, words in blocks for w in words], dtype=object))[0]
    owners = np.repeat(np.array([number for number, *_ in blocks], dtype=np.int64), lengths)
    repeated = repeated_tokens(tokens, owners)
    first_tokens = np.searchsorted(owners, np.arange(len(pages)))
    for first, found, runs in zip(first_tokens, pages["blocks"], pages["runs"], strict=True):
        if runs is not None:
            for start in first + np.flatnonzero(np.isin(run_hashes(found), runs)):
                repeated[start : start + REPEATED_TOKENS] = True
    with_article = {number for number, role, _ in blocks if role == ARTICLE}
    texts: list[list[str]] = [[] for _ in range(len(pages))]
    end = 0
    for (number, role, words), length in zip(blocks, lengths.tolist(), strict=True):
        start, end = end, end + length
        if role == ARTICLE:
            texts[number] += words
        elif role == OPEN and number not in with_article:
            texts[number] += [w for w, gone in zip(words, repeated[start:end], strict=True) if not gone]
    return pd.DataFrame(
        {"page_id": pages["page_id"], "url": pages["url"], "text": [" ".join(t) for t in texts]}
    )


def _repeated_runs(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """For pages without an article (``repeats_of``), the hashes of their ``runs`` that other pages of the host share."""

    def runs_of(batch: pd.Series) -> pd.DataFrame:
        blocks = [page_blocks(h) for h in batch]
        return pd.DataFrame({
            "needed": [_needs_repeats(b) for b in blocks],
            "runs": [np.unique(run_hashes(b)) for b in blocks],
        })

    read = F.pandas_udf(runs_of, "needed boolean, runs array<long>")
    runs = (
        pages.join(hosts, "host", "left_semi")
        .select("page_id", "host", read("html").alias("of"))
        .select("page_id", "host", "of.needed", F.explode("of.runs").alias("run"))
    )
    shared = runs.groupBy("host", "run").agg(F.count("*").alias("pages"), F.max("needed").alias("needed"))
    return (
        runs.where("needed")
        .join(shared.where("pages > 1 AND needed").select("host", "run"), ["host", "run"])
        .groupBy(F.col("page_id").alias("repeats_of"), F.col("host").alias("repeats_host"))
        .agg(F.collect_set("run").alias("runs"))
    )


def main_texts(pages: DataFrame, shard_pages: int = SHARD_PAGES) -> DataFrame:
    """The main text of every page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``: the blocks of the page's article in
    page order, joined by single spaces. A page without an article element keeps
    all its blocks but marked margins and runs of tokens repeated on the host.
    Null html gives empty text. Pages without a URL are taken as one host.

    A host with many pages is dealt over shards of about ``shard_pages`` pages.
    Runs repeated in different shards are found too, so the texts don't depend on it.
    """
    use_small_batches(pages.sparkSession)

    def blocks_of(batch: pd.Series) -> pd.Series:
        return pd.Series([page_blocks(h) for h in batch], dtype=object)

    def needs_repeats(batch: pd.Series) -> pd.Series:
        return pd.Series([_needs_repeats(page_blocks(h)) for h in batch], dtype=bool)

    host = F.lower(F.coalesce(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    sizes = pages.groupBy("host").count().where(F.col("count") > shard_pages)
    large = sizes.select("host", F.ceil(F.col("count") / shard_pages).alias("shards"))
    if large.count() <= BROADCAST_HOSTS:  # else Spark shuffles the pages for the join
        large = F.broadcast(large)
    without_article = F.pandas_udf(needs_repeats, "boolean")("html")
    hosts = StoredTable(
        pages.join(large, "host", "left_semi").where(without_article).select("host").distinct(),
        "main_text/hosts", few_files=True,
    ).rows
    if hosts.isEmpty():
        pages = pages.withColumn("runs", F.lit(None).cast("array<long>"))
    else:
        runs = StoredTable(_repeated_runs(pages, hosts), "main_text/runs").rows
        same_page = F.col("page_id").eqNullSafe(F.col("repeats_of")) & (F.col("host") == F.col("repeats_host"))
        pages = pages.join(runs, same_page, "left")
    read = F.pandas_udf(blocks_of, "array<struct<role: string, text: string>>")
    return (
        pages.select("page_id", "url", "host", "runs", read("html").alias("blocks"))
        .join(large, "host", "left")
        # one column, so that pages already dealt by host are dealt anew by shard
        .withColumn("part", F.pmod(F.xxhash64("page_id"), F.coalesce("shards", F.lit(1))))
        .withColumn("shard", F.concat_ws(" ", "host", "part"))
        .groupBy("shard")
        .applyInPandas(lambda group: _extract(group), "page_id long, url string, text string")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
