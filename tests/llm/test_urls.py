import math

import pytest

from cohortkit.llm.boosting import Booster
from cohortkit.llm.queries import URL_RULES
from cohortkit.llm.urls import filter_urls, fit_url_model, lexical_features
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan

PAGE_SCHEMA = "page_id bigint, url string"


def test_applies_url_rules_and_handles_edge_case_rows(frame):
    # All URLs in these tests are synthetic.
    cases = [
        (
            "https://WWW.Example.ORG/es/7?q=/x#y",
            "www.example.org",
            "/es/7",
            "example.org/es/",
        ),
        ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("x://com/de/", "com", "/de/", "com/de/"),
        ("http://É.com/fr/a\nb", "É.com", "/fr/a\nb", "com/fr/"),
        ("http://a.com/de/" + "x" * 50_000, "a.com", "/de/" + "x" * 50_000, "com/de/"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None),
        ("http://a.org:80/", "a.org:80", "/", None),
        *[("example.org/es/", "", "", None), ("", "", "", None), (None, "", "", None)]
        * 2,
    ]
    pages = with_conflicting_columns(
        frame([(None, case[0]) for case in cases], PAGE_SCHEMA),
        "host",
        "verdict",
        "blocked",
        "domain",
    )
    actual = filter_urls(pages, URL_RULES)
    assert "Python" not in physical_plan(actual)
    assert_rows_equal(
        actual.select("url", "host", "path", "rule", "domain"),
        [(*case, "own domain") for case in cases],
    )
    for row in actual.collect():
        assert row.verdict == URL_RULES.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )


def test_computes_lexical_features_for_single_url(frame):
    urls = frame(
        [("x://a-1.aa/b/c?d=1&e#f?g", "a-1.aa", "/b/c")],
        "url string, host string, path string",
    )
    features = urls.withColumns(lexical_features()).first()
    assert (
        features.url_length,
        features.host_depth,
        features.path_depth,
        features.parameters,
    ) == (24, 2, 2, 2)
    assert (features.host_digit_ratio, features.host_entropy) == pytest.approx(
        (1 / 6, 0.5 + math.log2(6) / 2)
    )


def test_decision_stump_leaf_values_match_newton_step(frame):
    training_data = frame([(x, int(x >= 10)) for x in range(20)], "x int, y int")
    (tree,) = Booster(trees=1, depth=1, rate=1.0).fit(training_data, ["x"], "y").trees
    # Each leaf has 10 rows, each with gradient magnitude 0.5 and hessian 0.25.
    assert 9 <= tree.splits[1][1] < 10
    assert tree.leaves == pytest.approx({2: -5 / 3.5, 3: 5 / 3.5})


def test_boosted_trees_classify_held_out_urls(frame, writer):
    def make_url(template_index: int) -> str:
        domain, page, number = *writer.random.sample(
            writer.vocabulary, 2
        ), writer.random.getrandbits(48)
        return [
            f"https://{domain}.example/{page}",
            f"https://www.{domain}.example/{page}/{number % 3000}.html?page=2",
            f"https://{domain}.test/{page}/",
            f"http://{number:x}{number % 9999}.example/{page}",
            f"https://{domain}.invalid/{page}",
            f"https://{domain}.test/{page}?a={number % 99}&b=1&c=2&d=3",
        ][template_index]

    labelled = frame(
        [(make_url(n % 6), n % 6 >= 3) for n in range(1_500)] + [(make_url(0), None)],
        "url string, blocked boolean",
    )
    model = fit_url_model(labelled, max_examples=1_000, booster=Booster(trees=5))
    predictions = filter_urls(
        frame([(n, make_url(n % 6)) for n in range(600)], PAGE_SCHEMA), {}, model=model
    )
    assert predictions.where("(verdict = 'block') = (page_id % 6 >= 3)").count() >= 590


def test_handles_empty_input_or_no_training_examples(frame):
    assert filter_urls(frame([], PAGE_SCHEMA), URL_RULES).collect() == []
    assert (
        filter_urls(frame([(1, "http://a.example/")], PAGE_SCHEMA), URL_RULES)
        .first()
        .verdict
        == "allow"
    )
