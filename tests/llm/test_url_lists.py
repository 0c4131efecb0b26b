"""Test effective-dated URL lists against a per-capture replay of the list entries. All URLs are synthetic."""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql.functions import col, lit, to_timestamp

from tallyhouse.llm.url_lists import ACTIONS, flag_blocked_captures, validity_intervals
from tests.compare import assert_same_rows
from tests.tables import make_df

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp_ntz"
)
CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(offset):
    return datetime(2018, 11, 3) + timedelta(days=offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "HTTP://Site.test./x/", "block", day(1)),
        ("a", "site.test/x", " Block", day(1)),
        ("a", "site.test/x", "remove", day(1)),
        ("a", "site.test/x", "remove", day(1.001)),
        ("a", "site.test/x", "allow", day(400)),
        (None, "site.test", "block", day(2)),
        (None, "site.test", "remove", day(3)),
        *(("a", pattern, "block", day(0)) for pattern in (None, "", "/x")),
        *(("a", "site.test/x", action, day(500)) for action in (None, "ban")),
        ("a", "site.test/x", "remove", None),
    ]
    expected = [
        ("a", "site.test/x", "block", day(1), day(1.001)),
        ("a", "site.test/x", "allow", day(400), None),
        (None, "site.test", "block", day(2), day(3)),
    ]
    assert_same_rows(
        validity_intervals(make_df(spark, ENTRY_SCHEMA, entries)), expected
    )


def test_blocked_flags_match_reference_replay(spark):
    rng = Random(1)
    hosts = ["hot.test"] * 4 + [
        "www.hot.test",
        "a.www.hot.test",
        "shot.test",
        "other.test",
    ]

    def random_url():
        return rng.choice(hosts) + rng.choice(["", "", "/a", "/a/b", "/ab"])

    def random_timestamp():
        return day(0) + timedelta(
            microseconds=rng.randrange(6) * 40 ** rng.randrange(10)
        )

    entries = [
        (rng.choice("xy"), random_url(), rng.choice(ACTIONS), random_timestamp())
        for _ in range(250)
    ]
    captures = [(f"https://{random_url()}", random_timestamp()) for _ in range(400)]

    def expected_match(url, fetched_at):
        latest_entries = {}
        for name, pattern, action, effective_at in sorted(
            entries, key=lambda entry: (entry[3], -ACTIONS.index(entry[2]))
        ):
            if effective_at <= fetched_at:
                latest_entries[name, pattern] = action, effective_at
        (host, *path), matches = url.removeprefix("https://").split("/"), []
        for (name, pattern), (action, effective_at) in latest_entries.items():
            domain, *path_prefix = pattern.split("/")
            if (
                action != "remove"
                and f".{host}".endswith(f".{domain}")
                and path[: len(path_prefix)] == path_prefix
            ):
                is_blocked = action == "block"
                matches.append(
                    (
                        -len(domain),
                        -len(path_prefix),
                        not is_blocked,
                        name,
                        pattern,
                        effective_at,
                        is_blocked,
                    )
                )
        return min(matches)[3:] if matches else (None, None, None, False)

    flagged_df = flag_blocked_captures(
        make_df(spark, CAPTURE_SCHEMA, captures), make_df(spark, ENTRY_SCHEMA, entries)
    )
    assert_same_rows(
        flagged_df, [(*capture, *expected_match(*capture)) for capture in captures]
    )


def test_edge_case_captures_and_column_name_collisions(spark):
    entries_df = make_df(
        spark,
        ENTRY_SCHEMA,
        [("a", pattern, "block", day(1)) for pattern in ("bad.test", "2.1", "[::1]")],
    )
    noon = "2018-11-04 12:00:00Z"
    cases = [
        (" HTTPS://good.test@M.Bad.Test.:8080?q#f", noon, True),
        ("bad.test:80/x", noon, True),
        ("bad.test:80/x", noon, True),
        ("http://[::1]:80/", noon, True),
        ("http://bad.test", "2018-11-04 00:00:00Z", True),
        ("http://bad.test", "2018-11-04 00:59:59+01:00", False),
        ("http://bad.test", None, False),
        ("http://bad.test@good.test/bad.test?bad.test", noon, False),
        ("http://192.0.2.1/", noon, False),
        ("http://" + "a." * 5000 + "bad.test" + "/a" * 5000, noon, True),
        *((url, noon, False) for url in (None, "", "::", "no url")),
    ]
    extra_columns = ["key", "at", "host", "level", "_key", "_found"]
    captures_df = make_df(
        spark, "url string, fetched_at string, expected boolean", cases
    ).withColumns(
        {
            "fetched_at": to_timestamp("fetched_at"),
            **dict.fromkeys([*extra_columns, "blocked", "pattern"], lit("mine")),
        }
    )
    flagged_df = flag_blocked_captures(captures_df, entries_df).select(
        "url", col("blocked") == col("expected"), *extra_columns
    )
    assert_same_rows(
        flagged_df, [(url, True, *["mine"] * len(extra_columns)) for url, _, _ in cases]
    )


def test_empty_tables(spark):
    captures_df = make_df(spark, CAPTURE_SCHEMA, [("a.test", day(1))])
    entries_df = make_df(spark, ENTRY_SCHEMA, [("a", "test", "block", day(0))])
    assert flag_blocked_captures(captures_df.limit(0), entries_df).isEmpty()
    assert_same_rows(
        flag_blocked_captures(captures_df, entries_df.limit(0)).select("blocked"),
        [(False,)],
    )
