"""News queries against plain-Python readings of the responses."""

import datetime as dt
import json
from collections import defaultdict
from email.utils import parsedate_to_datetime

from feedforge.plans import news
from feedforge.sources.tables import read_table


def _occurrences(spark, folder):
    for row in read_table(spark, folder, "news_raw").collect():
        doc = json.loads(row.value) if row.value else {}
        company = ((doc.get("feed") or {}).get("title_detail") or {}).get("value")
        for entry in doc.get("entries") or []:
            try:
                at = parsedate_to_datetime(entry["published"]).astimezone(dt.timezone.utc)
            except (KeyError, TypeError, ValueError):
                at = None
            yield company, entry.get("link"), (entry.get("source") or {}).get("title"), at


def test_source_coverage(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        want = defaultdict(set)
        for company, link, source, at in _occurrences(spark, folder):
            if None not in (company, link, source, at):
                want[source, company, at.date().replace(day=1)].add(link)
        got = {(r.source_title, r.company, r.month): r.articles for r in news.news_source_coverage(spark, folder).collect()}
        assert got == {k: len(v) for k, v in want.items()} and got


def test_daily_mentions(spark, sf_dir):
    want = defaultdict(set)
    for company, link, _, at in _occurrences(spark, sf_dir):
        if link is not None and at is not None:
            want[company, at.date()].add(link)
    got = {(r.company, r.ds): r.articles for r in news.news_daily_mentions(spark, sf_dir).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_approximate_daily_articles_are_exact_for_small_days(spark, sf_dir):
    want = defaultdict(set)
    for _, link, _, at in _occurrences(spark, sf_dir):
        if link is not None and at is not None:
            want[at.date()].add(link)
    got = {r.ds: r.approx_articles for r in news.approx_distinct_articles_daily(spark, sf_dir).collect()}
    assert got == {k: len(v) for k, v in want.items()}
