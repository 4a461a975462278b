import random
import re

import pytest
from pyspark.sql.functions import col, concat, expr, lit

from stationflow.llm import queries
from stationflow.llm.bloom_cascade import BloomCascade
from stationflow.llm.url_filter import classify_urls
from tests.helpers import explain_plan, sorted_rows
from tests.llm.made_up import table

PAGES = "page_id long, url string, rule string"
RULES = "host string, path string, verdict string"


def brute_force_url_filter(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host = host_and_path.partition("/")[0].encode().lower().decode()
    path = "".join(host_and_path.partition("/")[1:])
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("max_cascade_rules", [1000, 0])
def test_verdicts_match_brute_force(spark, max_cascade_rules):
    rng = random.Random(5)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "b", "net"], k=rng.randint(1, max_parts))
        segments = rng.choices(["/a", "/ab", "/"], k=rng.randrange(max_parts))
        return ".".join(labels), "".join(segments)

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    urls = [
        None,
        "",
        "net/",
        "://",
        "x://A.NET?/a",
        "x://É.b#y://net/",
        "x://b:80/a",
        "x://b/a\n/",
    ]
    urls += ["x://" + "a." * 5000 + "net" + "/a" * 5000]
    urls += ["http://{}{}".format(*random_host_and_path(5)) for _ in range(500)]
    pages = table(spark, [(n, url, "extra") for n, url in enumerate(urls)], PAGES)
    classified = classify_urls(
        pages, table(spark, rules, RULES), max_cascade_rules=max_cascade_rules
    )
    assert [row[1:] for row in sorted_rows(classified)] == [
        brute_force_url_filter(url, rules) for url in urls
    ]


def test_bloom_cascade_is_exact_despite_high_first_level_error_rate(spark):
    universe = spark.range(20_000).select("id", concat(lit("k"), "id").alias("key"))
    cascade = BloomCascade.build(
        universe.filter("id % 40 = 0"), universe, first_error_rate=0.3
    )
    assert len(cascade.levels) >= 4
    assert universe.filter(
        cascade.contains(col("key")) != expr("id % 40 = 0")
    ).isEmpty()


def test_handles_malformed_rules_duplicate_rows_and_empty_input(spark):
    pages = table(spark, [(None, "x://a.b"), (1, "x://c/d"), (1, "x://c/d")], PAGES)
    rules = [
        (None, "/", "block"),
        ("B", None, "block"),
        ("c", "d", "allow"),
        ("c", "/d", None),
    ]
    assert sorted_rows(classify_urls(pages, table(spark, rules, RULES))) == [
        (None, "a.b", "", "b", "block"),
        *[(1, "c", "/d", "c/d", "allow")] * 2,
    ]
    unmatched = classify_urls(pages, table(spark, [], RULES), unlisted="block")
    assert {(row.rule, row.verdict) for row in unmatched.collect()} == {(None, "block")}
    assert classify_urls(table(spark, [], PAGES), table(spark, rules, RULES)).isEmpty()


def test_url_report_runs_without_join_shuffle_or_python_udf(spark, sample_dir):
    report = queries.url_verdicts(spark, sample_dir)
    rules = spark.sql(queries.URL_RULES).collect()
    pages = sorted_rows(
        queries.read_table(spark, sample_dir, "pages").select("page_id", "url")
    )
    assert sorted_rows(report) == [
        (page_id, *brute_force_url_filter(url, rules)) for page_id, url in pages
    ]
    assert not re.search("Join|Exchange|Python|html", explain_plan(report))
