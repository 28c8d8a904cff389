from fnmatch import fnmatchcase

from hypothesis import given, settings
from hypothesis import strategies as st

from bugscope.llm.urls import GlobAutomaton, SiteRule, judge_urls


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab*", min_size=1, max_size=12), min_size=1, max_size=12), st.lists(st.text("ab", max_size=15), min_size=1, max_size=8))
def test_globs_match_as_one_by_one(globs, texts):
    found = GlobAutomaton(globs).matches([t.encode() for t in texts])
    assert found.tolist() == [[fnmatchcase(t, g) for g in globs] for t in texts]


def test_single_stars_stop_at_slashes():
    found = GlobAutomaton(["*.org/**", "**.org/**"]).matches([b"a.b.org/x/y", b"a.net/b.org/x"])
    assert found.tolist() == [[True, True], [False, True]]


def test_longest_fitting_rule_decides(spark):
    rules = [SiteRule("org", "/", "allow"), SiteRule("a.org", "/x/", "block"), SiteRule("org", "/x/y/", "allow")]
    expected = {
        "http://A.Org/x/1?q=/x/y/": ("a.org", "/x/1", "a.org/x/", "block"),
        "http://b.org/x/1#f": ("b.org", "/x/1", "org/", "allow"),
        "http://w.a.org/x/y/": ("w.a.org", "/x/y/", "a.org/x/", "block"),
        "http://ba.org/x/": ("ba.org", "/x/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "allow"),
        "http://casino.net/a": ("casino.net", "/a", None, "block"),
        "http://x.net/a.org/x/": ("x.net", "/a.org/x/", None, "allow"),
        "a.org/x/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 7) for u in expected] * 2, "url string, rule int")
    got = judge_urls(pages, rules, ["*casino*/**"]).collect()
    assert len(got) == 2 * len(expected)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == expected
    assert judge_urls(pages.where("false")).count() == 0
