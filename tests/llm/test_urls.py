import random
import re
from collections import Counter

from fallowkeep.llm.urls import filter_urls, create_rule_table
from tests.llm.support import create_df
from tests.support import to_multiset


def lower_ascii(text):
    return text.encode().lower().decode()


def compute_expected_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("review", None))
    return url, host, path, rule, verdict


def test_filter_urls_matches_brute_force_reference(spread):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "b", "a-", "É"], k=rng.randint(1, 4)))

    def random_path():
        return "/" + "".join(
            rng.choices(["x", "/", "y", "!", "\U0010ffff"], k=rng.randrange(4))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(400)
    ]
    rules += [
        ("allow", "", "/y"),
        ("block", "ab", ""),
        ("allow", "b", "/x"),
        ("block", "b", "/x"),
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?x', '#y/'])}"
        for _ in range(900)
    ]
    urls += [
        None,
        "",
        "b/x",
        "://",
        "x://AB",
        "x://ab?/x",
        "x://b:80/x",
        "x://b./x",
        "a://b://c/x",
    ]
    urls += ["http://b/x"] * 450 + ["http://b/x" + "y" * 100_000, "x://b/x\ny"]
    pages_df = create_df(spread, zip(urls), "url string")

    result_df = filter_urls(
        pages_df, create_rule_table(spread, rules), default="review"
    )

    assert to_multiset(result_df) == Counter(
        compute_expected_verdict(url, rules) for url in urls
    )


def test_handles_null_rule_fields_and_empty_rule_table(spark):
    pages_df = create_df(spark, [("http://a.org",), ("http://b.org/",)], "url string")
    rules = [("block", "A.org", None), ("block", None, "/"), (None, "b.org", "/")]
    rules_df = create_df(spark, rules, "verdict string, host string, path string")
    actual = to_multiset(filter_urls(pages_df, rules_df), "rule", "verdict")
    assert actual == {("a.org", "block"): 1, (None, "allow"): 1}
    assert to_multiset(
        filter_urls(pages_df, create_rule_table(spark, [])), "verdict"
    ) == {"allow": 2}
