import re

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal
from wardhouse.llm import queries
from wardhouse.llm.recipe import URL_RULES
from wardhouse.llm.statements import URL_VERDICTS_SQL
from wardhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
    site_rule,
)
from wardhouse.operators.frames import create_small_df

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
GLOBS = st.lists(
    st.sampled_from(["a", "b", "é", "/", "*", "?", r"\*"]), max_size=6
).map("".join)
PAGES_SCHEMA = "page_id long, url string"
EDGE_CASE_URLS = (
    *(None, "", "example.org/es/", "://", "http://org", "http://org/", "http://borg/"),
    *(
        "HTTP://A.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
    ),
    *(
        "http://example.org/en/12?q#f",
        "http://example.org?/es/",
        "http://a.net/b.com/de/",
    ),
    *(
        "http://É.com/de/\n",
        "x://a.com:80/de/",
        "a://b.com/fr/://c.com/de/",
        "http://.org/",
    ),
    f"http://{'a.' * 5_000}com/de/{'x' * 10_000}",
)


@settings(deadline=None)
@given(
    st.lists(GLOBS, max_size=60),
    st.lists(st.text("abé/*\U0001f600", max_size=6), max_size=8),
)
def test_glob_automaton_first_match_agrees_with_regex(globs, texts):
    def matches(glob, text):
        tokens = re.findall(r"\\.|\*\*|.", glob)
        return re.fullmatch(
            "".join(GLOB_TO_REGEX.get(t, re.escape(t[-1])) for t in tokens), text
        )

    # Prepend a long glob so that the others cross word boundaries in the bitmask.
    globs = ["c" * 58, *globs]
    expected = [
        next((i for i, glob in enumerate(globs) if matches(glob, text)), len(globs))
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_matches(pa.array(texts, pa.string())).tolist()
        == expected
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    pages = duckdb.read_parquet(f"{sample_dir}/pages.parquet")
    expected = pa.table(pages.query("pages", URL_VERDICTS_SQL))
    assert_rows_equal(queries.url_verdicts(spark, sample_dir), expected)


def test_edge_case_and_duplicate_urls_match_reference_sql(spark):
    pages = create_small_df(
        spark, [*enumerate(EDGE_CASE_URLS), (0, None), (None, "a://org/")], PAGES_SCHEMA
    )
    expected = pa.table(
        duckdb.from_arrow(pages.toArrow()).query("pages", URL_VERDICTS_SQL)
    )
    result = apply_url_rules(with_conflicting_columns(pages, "host", "rule"), URL_RULES)
    assert_rows_equal(result.select(*expected.schema.names), expected)
    assert apply_url_rules(pages.limit(0), URL_RULES).isEmpty()


def test_block_wins_ties_and_site_rule_wildcards_are_literal(spark):
    rules = [
        site_rule(ALLOW, "a.com", ""),
        site_rule(ALLOW, "b.com", "/*"),
        UrlRule("files", BLOCK, ("**.exe",)),
    ]
    verdicts = {
        "x://a.com": ("a.com", ALLOW),
        "x://a.common/": (None, BLOCK),
        "x://a.com/setup.exe": ("files", BLOCK),
        "x://b.com/*": ("b.com/*", ALLOW),
        "x://b.com/page": (None, BLOCK),
    }
    result = apply_url_rules(
        create_small_df(spark, enumerate(verdicts), PAGES_SCHEMA), rules, default=BLOCK
    )
    expected = [(url, *verdict) for url, verdict in verdicts.items()]
    assert_rows_equal(result.select("url", "rule", "verdict"), expected)
