"""URL rules and lists against plain Python; the addresses are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import url_filter

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
URLS = [
    (1, "https://a.example.com/en/1", "example.com/en/", "block"),
    (2, "HTTP://WWW.Example.com/en/1?x#y", "www.example.com/en/", "allow"),
    (3, "http://notexample.com/en/1", "com/", "allow"),
    (4, "http://example.com", None, "allow"),
    (5, "http://x.net/es/1", "net/es/", "block"),
    (6, "http://x.net/ES/1", None, "allow"),
    (7, "https://www.x.org:443/a/?b=2&utm_source=feed&a=1#top", None, "block"),
    (8, "http://x.org/a?a=1&b=2", None, "block"),
    (9, "http://x.org/a?a=1", None, "allow"),
    (10, None, None, "allow"),
    (11, "", None, "allow"),
    (12, "mailto:someone", None, "allow"),
    (13, "x://", None, "allow"),
    (14, "http://x.org/a?u=http://x.com/", None, "allow"),
    (7, "https://www.x.org:443/a/?b=2&utm_source=feed&a=1#top", None, "block"),
    (15, "http://y.org/" + "long/" * 50_000, None, "block"),
]


@pytest.mark.parametrize("blocks", [1, 1 << 18])
def test_rules_then_list(spark, blocks):
    pages = spark.createDataFrame([u[:2] for u in URLS], "page_id int, url string").selectExpr("*", "1 AS key", "2 AS Host", "3 AS row")
    listed = spark.createDataFrame([("http://x.org/a?b=2&a=1",), ("http://x.org/a?b=2&a=1",), (None,), (URLS[-1][1],), ("http://b.com/",)], "url string")
    judged = url_filter.judge_urls(pages, listed, RULES, blocks)
    assert judged.columns == ["page_id", "url", "key", "row", "host", "path", "rule", "verdict"]
    got = judged.select("page_id", "url", "rule", "verdict").collect()
    assert sorted(str(tuple(r)) for r in got) == sorted(map(str, URLS))
    for r in judged.where("url IS NOT NULL").collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url)
        assert (r.host, r.path) == ((parts[1].lower(), parts[2]) if parts else ("", ""))


def test_list_without_entries(spark):
    pages = spark.createDataFrame([u[:2] for u in URLS], "page_id int, url string")
    judged = url_filter.judge_urls(pages, pages.select("url").limit(0), {})
    assert judged.where("verdict = 'allow' AND rule IS NULL").count() == len(URLS)
    assert url_filter.judge_urls(pages.limit(0), pages.select("url"), RULES).count() == 0


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    blocks = 20_000 // url_filter.URLS_PER_BLOCK
    bloom = url_filter.bloom_blocks(keys.where("crc32(key) % 2 = 0"), blocks)
    bits = [F.col(f"word{k}").bitwiseAND(bit) != 0 for k, bit in enumerate(url_filter.key_bits("key"))]
    hits = keys.withColumn("block", url_filter.block_of("key", blocks)).join(bloom, "block").where(bits[0] & bits[1] & bits[2] & bits[3])
    listed, other = hits.where("crc32(key) % 2 = 0").count(), hits.where("crc32(key) % 2 = 1").count()
    assert listed == keys.where("crc32(key) % 2 = 0").count() and other < 200


def test_thin_pages(spark):
    # Invented pages; only words that a reader sees count.
    pages = [("a", "<nav>one two three</nav><p>four</p>"), ("b", "<p>one two</p><p>three"), ("c", None), ("d", "<script>x y z</script><!-- a b c -->")]
    found = url_filter.thin_pages(spark.createDataFrame(pages, "url string, html string"), 3)
    assert sorted(r.url for r in found.collect()) == ["a", "d"]
