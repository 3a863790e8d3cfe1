"""Rules, templates and verdicts for web addresses."""

import pandas as pd
import pytest

from taxilens.llm.urls import judge_urls, merge_similar, path_templates


def test_rules_and_parts(spark):
    cases = {
        "https://WWW.Example.com/en/1?q#x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, None),
        "http://x.net/es/a": ("x.net", "/es/a", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, None),
        "http://x.net?a=/es/": ("x.net", "", None, None),
        "a://b://c/d": ("b:", "//c/d", None, None),
        "//x.com/a": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert len(found) == len(cases)
    for i, (host, path, rule, verdict) in enumerate(cases.values()):
        r = found[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_templates_follow_labels(spark):
    rows = [(i, f"http://a.org/{'bad' if i % 2 else 'good'}/{i}") for i in range(200)]
    rules = [("block", f"a.org/bad/{i}") for i in range(1, 30, 2)] + [("allow", f"a.org/good/{i}") for i in range(0, 30, 2)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {r.template for r in found} == {"/bad/*", "/good/*"}
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in found)


def test_deep_and_equal_sections_have_their_own_verdicts(spark):
    deep = [f"http://a.org/a/b/c/{'bad' if i % 2 else 'good'}/{i}" for i in range(60)]
    equal = [f"http://b.org/s{i % 25}/{i}" for i in range(750)]
    small = [f"http://c.org/s{i % 50}/{i}" for i in range(200)]
    rules = [(("block" if i % 2 else "allow"), f"a.org/a/b/c/{'bad' if i % 2 else 'good'}/{i}") for i in range(40, 60)]
    rules += [("block", f"b.org/s7/{i}") for i in range(507, 750, 25)] + [("allow", "b.org/s8/"), ("block", "c.org/s7/7")]
    rules += [("allow", f"c.org/s{i}/{i}") for i in range(10, 50)]
    pages = spark.createDataFrame(list(enumerate(deep + equal + small)), "page_id long, url string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 1010
    for r in found:
        bad = "/bad/" in r.path or (r.host != "a.org" and r.path.startswith("/s7/"))
        assert r.verdict == ("block" if bad else "allow"), r
    assert {r.template for r in found if r.host == "c.org"} == {"/s7/*", "/*/*"}


def test_labels_of_other_hosts_do_not_count(spark):
    rows = [(i, f"http://{'ab'[i % 2]}.org/en/{i}") for i in range(200)]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), [("block", "a.org/en/")]).collect()
    assert all(r.verdict == ("allow" if r.page_id % 2 else "block") for r in found)


def test_given_labels_change_verdicts_on_their_own_host(spark):
    rows = [(i, f"http://{'ab'[i % 2]}.org/{'bad' if i % 3 else 'good'}/{i}") for i in range(300)]
    labels = [(f"http://a.org/{'bad' if i % 3 else 'good'}/x{i}", bool(i % 3)) for i in range(30)] + [("http://b.org/bad/1", None)]
    found = judge_urls(
        spark.createDataFrame(rows, "page_id long, url string"), [], spark.createDataFrame(labels, "url string, blocked boolean")
    ).collect()
    assert len(found) == 300
    assert all(r.verdict == ("block" if r.host == "a.org" and r.page_id % 3 else "allow") for r in found)


def test_ids_above_each_other_become_wildcards(spark):
    paths = [f"/user/{i}/{part}/{7 * i + j}" for i in range(100) for part in ("photos", "posts") for j in range(2)]
    pages = spark.createDataFrame([("h", p, None) for p in paths], "host string, path string, blocked boolean")
    found = path_templates(pages).collect()
    assert len(found) == len(set(paths))
    assert {r.template.rsplit("/", 1)[0] for r in found} == {"/user/*/photos", "/user/*/posts"}


@pytest.mark.parametrize("depth", [1, 400])
def test_work_does_not_grow_with_depth(spark, depth):
    """Copies of a long address, as crawler traps give them, and two that part at their end."""
    trap = "/a" * depth
    pages = [("h", trap, None), ("h", trap, True), ("g", trap + "/x", None), ("g", trap + "/y", None)]
    tracker = spark.sparkContext.statusTracker()
    group = f"depth-{depth}"
    spark.sparkContext.setJobGroup(group, group)
    found = path_templates(spark.createDataFrame(pages, "host string, path string, blocked boolean")).collect()
    jobs = len(tracker.getJobIdsForGroup(group))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    templates = {(r.host, r.template, r.labelled, r.blocked) for r in found}
    alone = "/*" if depth == 1 else "/a/**"
    assert templates == {("h", alone, 1, 1), ("g", trap + "/*", 0, 0)} and len(found) == 3
    assert 0 < jobs < 40


def test_depth_and_empty_table(spark):
    pages = [("h", "/a/b/c/d/e", None), ("h", "/a/b/c/d/f", None), ("h", "/", None)]
    found = path_templates(spark.createDataFrame(pages, "host string, path string, blocked boolean")).collect()
    assert sorted(r.template for r in found) == ["", "/a/b/c/d/*", "/a/b/c/d/*"]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_similar_templates_share_their_labels():
    frame = pd.DataFrame({"host": "h", "labelled": [50, 60, 40], "blocked": [2, 3, 39], "templates": [1, 2, 1]})
    merged = merge_similar(frame).set_index("labelled").share
    assert merged[50] == merged[60] == (2 + 2 * 3 + 2) / (50 + 2 * 60 + 4)
    assert merged[40] == (39 + 2) / (40 + 4)
