import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from casetally.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.llm.corpora import with_conflicting_columns

# All lists and URLs in this module are synthetic.
ENTRY_SCHEMA = "list_name string, verdict string, pattern string, action string, effective_at timestamp_ntz"
VERDICTS = ["block", "allow"]
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def reference_verdict(entries, url, as_of):
    """Replay entries up to ``as_of`` and return the best match as (blocked, list name, pattern)."""
    rule_states = {}
    for list_name, verdict, pattern, action, effective_at in sorted(
        entries, key=lambda entry: entry[:2:-1]
    ):
        if effective_at <= as_of:
            rule_states[verdict, list_name, pattern] = action == "add"
    parsed_url, matches = urlsplit(url), []
    for (verdict, list_name, pattern), is_active in rule_states.items():
        domain, slash, path = pattern.partition("/")
        matches_domain = f".{parsed_url.hostname}".endswith(f".{domain}")
        if (
            is_active
            and matches_domain
            and f"{parsed_url.path}/".startswith(f"{slash}{path}/")
        ):
            matches.append((-len(domain), -len(path), verdict, list_name, pattern))
    *_, verdict, list_name, pattern = min(matches, default=(None,) * 3)
    return verdict == "block", list_name, pattern


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 40),
        ("remove", 90),
        ("remove", 95),
    ]
    history += [("add", 100), ("remove", 100), ("add", 400), ("ban", 500)]
    entries = [
        (None, "block", "HTTP://Bad.example./a/", action, day(n))
        for action, n in history
    ]
    entries += [
        ("x", "block", None, "add", day(0)),
        ("x", "block", "a.example", "add", None),
    ]
    assert sorted(
        build_validity_intervals(spark.createDataFrame(entries, ENTRY_SCHEMA)).collect()
    ) == [
        (None, "block", "bad.example/a", day(1), day(90)),
        (None, "block", "bad.example/a", day(400), None),
    ]


def test_verdicts_match_reference_replay(spark):
    choice = random.Random(1).choice
    hosts = ["example", "a.example", "www.a.example", "ba.example", "x.y.b.example"]
    paths = ["", "/p", "/pq", "/p/q", "/p/q/r/s"]
    days = [day(n) for n in range(0, 200, 9)]
    entries = [
        (
            choice("lm"),
            choice(VERDICTS),
            choice(hosts[1:]) + choice(paths[:4]),
            action,
            choice(days),
        )
        for action in ["add", "remove"] * 150
    ]
    captures = [
        (f"https://{choice(hosts)}{choice(paths)}", choice(days)) for _ in range(600)
    ]
    actual_df = flag_blocked_captures(
        spark.createDataFrame(captures, CAPTURE_SCHEMA),
        spark.createDataFrame(entries, ENTRY_SCHEMA),
    )
    expected = [
        (*capture, *reference_verdict(entries, *capture)) for capture in captures
    ]
    assert sorted(row[:5] for row in actual_df.collect()) == sorted(expected)


def test_preserves_all_edge_case_captures(spark):
    entries_df = spark.createDataFrame(
        [("l", "block", "bad.example", "add", day(1))], ENTRY_SCHEMA
    )
    blocked_urls = ["HTTP://me:pw@WWW.Bad.Example.:80?q", "//bad.example#x"]
    blocked_urls.append("bad.example/" + "a/" * 50_000)
    allowed_urls = [
        None,
        "",
        "/",
        "http://bad.example@ok.example/",
        "http://ok.example/?to=@bad.example",
    ]
    captures = [(url, day(1)) for url in blocked_urls + allowed_urls] + [
        ("bad.example", None)
    ] * 2
    captures_df = with_conflicting_columns(
        spark.createDataFrame(captures, CAPTURE_SCHEMA)
    )
    captures_df = captures_df.withColumnRenamed("doc", "pattern")
    rows = flag_blocked_captures(captures_df, entries_df).collect()
    assert len(rows) == len(captures)
    assert {row.url for row in rows if row.blocked} == set(blocked_urls)
    assert {(row.pattern, row.row) for row in rows} == {
        ("bad.example", "row"),
        (None, "row"),
    }
    assert flag_blocked_captures(captures_df.limit(0), entries_df).collect() == []
    assert flag_blocked_captures(captures_df, entries_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(captures)
