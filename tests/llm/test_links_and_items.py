"""Trust among the hosts of a site, and benchmark items that occur more than once."""

from geopulse.llm import benchmark_overlap, host_trust
from tests.llm.conftest import sentence


def test_hosts_of_one_site_share_distrust(spark):
    urls = [f"http://bad.site.org/ads/{i}" for i in range(5)] + ["http://other.site.org/x", "http://www.else.org/x"]
    pages = spark.createDataFrame([(i, url, "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = {r.page_id: r for r in host_trust.judge_urls(pages, [], ["bad.site.org/ads/"], blocked_part=0.3).collect()}
    assert found[5].distrust > 0 and found[5].verdict == "block" and found[6].distrust == 0 and found[6].verdict == "allow"
    assert {r.verdict for r in host_trust.judge_urls(pages, [], []).collect()} == {"allow"}


def test_an_item_with_two_texts_counts_once(spark, monkeypatch):
    one, two = sentence(1, 12), sentence(2, 12)
    docs = spark.createDataFrame([(1, f"{one} {two}", 5)], "doc_id long, text string, `a name` int")
    benchmark = spark.createDataFrame([("i", one), ("i", two)], "item_id string, text string")
    for limit in (benchmark_overlap.PASS_BYTES, 10):
        monkeypatch.setattr(benchmark_overlap, "PASS_BYTES", limit)
        row = benchmark_overlap.find_passages(docs, benchmark).first()
        assert row["items"] == ["i"] and len(row.hit_words) == 24 and row.row["a name"] == 5
