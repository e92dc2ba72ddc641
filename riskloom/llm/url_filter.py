"""Verdicts on page addresses: rules for hosts and paths, then a list of single URLs.

A short list of rules such as ``example.com/en/`` decides for whole sites and
sections; the longest rule that fits wins. All other pages are looked up in a list
of URLs that may be as large as the crawl itself. Both sides are compared in a
canonical form, so one entry covers every spelling of an address. A blocked Bloom
filter of the list, a broadcast table of bounded size, clears nearly all pages that
aren't listed; only possible hits are shuffled to an exact join with the list.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize

# A block is four 64-bit words, and each URL sets one bit in each of them.
WORDS = 4
URLS_PER_BLOCK = 16
# About 20 MB as a broadcast table. Longer lists fill the blocks more: more pages then reach the exact join.
MAX_BLOCKS = 1 << 18
# Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"^(utm_\w*|gclid|fbclid|ref)(=|$)"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def address_part(url: str | Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def host(url: str | Column) -> Column:
    """The host, with A-Z in lower case; empty if ``url`` is NULL or has no ``://``."""
    return F.translate(address_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: str | Column) -> Column:
    """What follows the host up to the query or fragment."""
    return address_part(url, 2)


def canonical(url: str | Column) -> Column:
    """One form for all spellings of an address; NULL without a host.

    Scheme, default port, ``www.``, closing slashes, fragment and tracking parameters go,
    and the other parameters are sorted.
    """
    name = F.regexp_replace(host(url), r"^www\.|\.?(:80|:443)?$", "")
    wanted = F.filter(F.split(address_part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))
    query = F.array_join(F.array_sort(wanted), "&")
    whole = F.concat(name, F.regexp_replace(path(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
    return F.when(name != "", whole)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's."""

    def fits(rule: str) -> Column:
        site, slash, rest = rule.partition("/")
        return ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*[F.when(fits(r), r) for r in longest_first], F.lit(None).cast("string"))


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def key_bits(key: str) -> list[Column]:
    """The bit that a key sets in each word of its block, from six bits of its hash each."""
    spread = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(spread, 6 * k).bitwiseAND(63).cast("int")) for k in range(WORDS)]


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The blocked Bloom filter of a ``key`` column: one row for each block that isn't empty."""
    words = [F.bit_or(bit).alias(f"word{k}") for k, bit in enumerate(key_bits("key"))]
    return keys.groupBy(block_of("key", blocks)).agg(*words)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Mapping[str, str], max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``pages`` and ``listed`` have a ``url`` column. ``rules`` maps a host and path to a
    verdict and is short, since each page is compared with every rule. A page without a
    rule is blocked if its URL is listed. NULL URLs and texts that aren't URLs have an empty host
    and path and are allowed; in ``listed`` they are ignored. Repeated rows stay, and
    input columns named like a result are replaced.
    """
    results = ["host", "path", "rule", "verdict"]
    kept = [c for c in pages.columns if c.lower() not in results]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    ruled = pages.select(row, host("url").alias("host"), path("url").alias("path"), canonical("url").alias("key"))
    ruled = ruled.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("key", F.when(F.col("rule").isNull(), F.col("key")))

    keys = materialize(listed.select(canonical("url").alias("key")).where("key IS NOT NULL").distinct())
    blocks = min(max_blocks, keys.count() // URLS_PER_BLOCK + 1)
    tested = ruled.withColumn("block", block_of("key", blocks)).join(F.broadcast(bloom_blocks(keys, blocks)), "block", "left")
    hits = [F.col(f"word{k}").bitwiseAND(bit) != 0 for k, bit in enumerate(key_bits("key"))]
    possible = F.coalesce(F.col("key").isNotNull() & reduce(Column.__and__, hits), F.lit(False))

    columns = ["row", "host", "path", "rule"]
    cleared = tested.where(~possible).select(*columns, F.lit(False).alias("listed"))
    exact = keys.withColumn("listed", F.lit(True))
    checked = tested.where(possible).join(exact, "key", "left").select(*columns, F.coalesce("listed", F.lit(False)).alias("listed"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    verdict = F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")
    return cleared.unionByName(checked).select("row.*", "host", "path", "rule", verdict)


def thin_pages(pages: DataFrame, min_words: int = 60) -> DataFrame:
    """The ``url`` of every page whose HTML shows fewer than ``min_words`` words; pages without HTML count as unread."""
    hidden = r"(?is)<(script|style|nav|footer)\b.*?</\1>|<!--.*?-->|<[^>]*>"
    shown = F.trim(F.regexp_replace("html", hidden, " "))
    return pages.where(F.size(F.split(shown, r"\s+")) < min_words).where("html IS NOT NULL").select("url")
