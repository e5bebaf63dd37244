"""All URLs in these tests are synthetic."""

import math
import random
import struct

import pytest

from stockwright.llm.queries import URL_RULES, url_verdicts
from stockwright.llm.url_filter import (
    N_FEATURES,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABELLED_URLS_SCHEMA = "url string, verdict string"


def test_longest_matching_rule_overrides_model(spark):
    long_path = "/en/" + "x" * 200_000
    cases = [
        (
            "http://A.Example.NET/en/x?q=/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?a/en/", "example.net", "", None, "by model"),
        ("http://example.com/de", "example.com", "/de", None, "by model"),
        ("x://org/fr/y://net/\n#z", "org", "/fr/y://net/\n", "org/fr/", "allow"),
        ("http://É.example.net:80/", "É.example.net:80", "/", None, "by model"),
        (
            f"://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        *[
            (url, "", "", None, "by model")
            for url in [None, None, "", "example.net/en/"]
        ],
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [case[:1] for case in cases], "url string"), "Host", "verdict"
    )
    for intercept, verdict in [(1.0, "block"), (0.0, "allow")]:
        actual = collect_rows(classify_urls(pages_df, UrlModel(intercept), URL_RULES))
        expected = [(*case[:4], case[4].replace("by model", verdict)) for case in cases]
        assert to_sorted_tuples(
            actual, "url", "host", "path", "rule", "verdict"
        ) == to_sorted_tuples(expected)
        assert_conflicting_columns_preserved(actual)


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    rng, rows = random.Random(0), []
    for seed in range(1200):
        site, page = make_random_text(seed, 2).split()
        host_token = rng.choice(["casino", "news", "prize"])
        path_token = rng.choice(["casino", "prize"])
        verdict = (
            "block" if host_token == "casino" or path_token == "prize" else "allow"
        )
        rows.append(
            (f"https://{site}{host_token}.example/{path_token}-{page}", verdict)
        )
    invalid_rows = [
        (None, "block"),
        ("https://a.example/", None),
        ("https://a.example/", "maybe"),
    ]
    model = fit_url_model(
        make_df(spark, rows[:900] + invalid_rows, LABELLED_URLS_SCHEMA),
        max_examples=600,
    )
    classified_df = classify_urls(
        make_df(spark, rows[900:], "url string, truth string"), model
    )
    assert (
        sum(row["verdict"] == row["truth"] for row in collect_rows(classified_df))
        >= 0.98 * 300
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("labels, verdict", [([], "allow"), (["block"], "block")])
def test_empty_or_single_class_training_set_yields_constant_model(
    spark, labels, verdict
):
    model = fit_url_model(
        make_df(
            spark,
            [("http://a.example/", label) for label in labels],
            LABELLED_URLS_SCHEMA,
        )
    )
    pages_df = make_df(spark, [("http://b.example/",)], "url string")
    assert classify_urls(pages_df, model).first().verdict == verdict
    assert collect_rows(classify_urls(pages_df.limit(0), model)) == []


def murmur3(data: bytes, state: int) -> int:
    """Compute Spark's string ``hash``, which mixes in each trailing byte as a signed value."""

    def rotate_left(value: int, bits: int) -> int:
        value &= 0xFFFFFFFF
        return (value << bits | value >> 32 - bits) & 0xFFFFFFFF

    for word in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state ^= rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593
        state = (rotate_left(state, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    state ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = (state ^ state >> shift) * factor & 0xFFFFFFFF
    return state


def expected_feature_indices(host: str, path: str) -> set[int]:
    return {
        murmur3(padded[start : start + size].encode(), murmur3(namespace, 42))
        % N_FEATURES
        for namespace, padded in [(b"host", f"^{host}$"), (b"path", f"^{path}$")]
        for size in (3, 4, 5)
        for start in range(len(padded) - size + 1)
    }


def test_block_probability_matches_hashed_ngram_reference(spark):
    rng = random.Random(1)
    model = UrlModel(
        -0.3, {feature: rng.gauss(0, 0.2) for feature in range(N_FEATURES)}
    )
    urls = [
        None,
        "x://a",
        "https://WWW.Ex.example/aaaaaa/é🙂\n?b=1",
        "ftp://b.example/aaa#c",
    ]
    for row in collect_rows(
        classify_urls(make_df(spark, [(url,) for url in urls], "url string"), model)
    ):
        odds = math.exp(
            -0.3
            + sum(
                map(
                    model.weights.get,
                    expected_feature_indices(row["host"], row["path"]),
                )
            )
        )
        assert row["block_probability"] == pytest.approx(odds / (1 + odds))


def test_url_verdicts_classifies_all_pages_using_rules_and_labels(spark, tmp_path):
    urls = [
        f"http://{make_random_text(n, 1)}-{['news', 'casino'][n % 2]}.example.com/en/"
        for n in range(300)
    ]
    labels = [(url, "block" if "casino" in url else "allow") for url in urls]
    make_df(spark, labels[:200], LABELLED_URLS_SCHEMA).write.parquet(
        f"{tmp_path}/url_labels.parquet"
    )
    holdout = [*labels[200:], ("http://a-casino.example.net/en/", "allow")]
    pages_df = make_df(
        spark,
        [(n, url) for n, (url, _) in enumerate(holdout)],
        "page_id int, url string",
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = collect_rows(url_verdicts(spark, str(tmp_path)).orderBy("page_id"))
    assert [row["verdict"] for row in actual] == [verdict for _, verdict in holdout]
