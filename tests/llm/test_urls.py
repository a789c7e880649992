"""Address rules and the lexical model. All addresses are made up."""

from transect.llm import url_filter


def test_rules_and_model(spark):
    urls = ["http://A.Example.com/en/1", "https://www.example.com/en/x?q=1", "http://shop.com/", "http://shop.com", "x://b.net/es/?a#b",
            None, "no scheme", "", "http://notexample.com/en/", "http://site.org/de/1"]
    urls += [f"http://h{i}.net/fr/{i}" for i in range(30)] + [f"http://h{i}.com/de/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages).toPandas().sort_values("page_id").set_index("page_id")
    assert len(rows) == len(urls) and set(rows.verdict) <= {"allow", "block"}
    assert rows.host[:5].tolist() == ["a.example.com", "www.example.com", "shop.com", "shop.com", "b.net"]
    assert rows.path[:8].tolist() == ["/en/1", "/en/x", "/", "", "/es/", "", "", ""]
    assert [r if isinstance(r, str) else None for r in rows.rule[:10]] == [
        "example.com/en/", "www.example.com/en/", "com/", None, "net/es/", None, None, None, "com/", None]
    assert rows.verdict[:3].tolist() == ["block", "allow", "allow"]
    assert rows.block_score.notna().equals(rows.rule.isna())
    assert url_filter.judge_urls(pages.where("page_id < 0")).count() == 0
