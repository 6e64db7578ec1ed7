import random
from collections import Counter

from ratewake.llm.url_rules import index_rules, apply_url_rules, create_rule_table
from tests.llm import brute_force
from tests.llm.corpora import collect_multiset


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return apply_url_rules(pages, create_rule_table(spark, rules), **options).orderBy(
        "page_id"
    )


def test_overlapping_rules_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "b-a", "net", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_parts):
        parts = rng.choices(
            ["a", "ab", "/", ".", "+", "(", "\\", "$"], k=rng.randint(0, max_parts)
        )
        return rng.choice(["", "/" + "".join(parts)])

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(3))
        for _ in range(150)
    ]
    urls = [f"http://{generate_host(4)}{generate_path(6)}" for _ in range(600)]
    expected = [
        (page_id, *brute_force.classify_url(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert collect_multiset(judged(spark, urls, rules)) == Counter(expected)


def test_handles_wildcards_null_fields_and_rules_without_a_complete_token(spark):
    rules = [("block", None, "/*.ex"), ("block", "ads*.io", None), (None, "org", "/")]
    urls = ["http://a.org/b/c.exe", "http://x.ads7.io", "http://ads.org/x.io"]
    assert [row.rule for row in judged(spark, urls, rules).collect()] == [
        "/*.ex",
        "ads*.io",
        None,
    ]


def test_empty_rule_set_uses_default_action(spark):
    assert judged(spark, ["http://a.org/"], [], default="block").first()[3:] == (
        None,
        "block",
    )


def test_rules_are_indexed_by_least_frequent_url_token(spark):
    counts = {"": 9, "example": 9, "net": 4, "en": 2}
    tokens = spark.createDataFrame(
        [(token,) for token in Counter(counts).elements()], ["token"]
    )
    rules = create_rule_table(
        spark, [("block", "example.net", "/en/"), ("block", "example.net", "/en")]
    )
    indexed_rules = collect_multiset(index_rules(rules, tokens), "rule", "token")
    assert set(indexed_rules) == {("example.net/en/", "en"), ("example.net/en", "net")}
