"""Reports without reference SQL, checked against plain-Python versions of them."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from rowsmith.plans import badge_reports as R
from rowsmith.plans import publish_jobs as PJ
from tests import brute as B
from tests.compare import normalized

FOLDERS = ["sf0.01", "odd"]


def _bag(rows):
    return Counter(normalized([tuple(r) for r in rows]))


@pytest.fixture(params=FOLDERS)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_normalize_text(spark, tables):
    want = [(r["_Id"], B.clean_name(r["_Name"])) for r in B.rows(tables, "badge_awards")]
    assert _bag(R.normalize_text(spark, tables).collect()) == _bag(want)


def test_normalized_names_are_stable(spark, tables):
    got = R.normalize_text(spark, tables).collect()
    assert all(n is None or B.clean_name(n) == n for _, n in got)


def test_badge_name_year_counts(spark, tables):
    c = Counter((B.clean_name(r["_Name"]), B.utc_year(r["_Date"])) for r in B.rows(tables, "badge_awards"))
    want = [(k[0], k[1], n) for k, n in c.items()]
    assert _bag(R.badge_name_year_counts(spark, tables).collect()) == _bag(want)


def test_name_variant_groups(spark, tables):
    variants, counts = defaultdict(set), Counter()
    for r in B.rows(tables, "badge_awards"):
        n = B.clean_name(r["_Name"])
        if n is not None:
            variants[n].add(r["_Name"])
            counts[n] += 1
    want = [(n, len(v), counts[n], sorted(v, key=lambda s: [ord(ch) for ch in s])) for n, v in variants.items()]
    assert _bag(R.name_variant_groups(spark, tables).collect()) == _bag(want)


def test_first_award_per_badge(spark, tables):
    best, counts = {}, Counter()
    big = 2**70
    for r in B.rows(tables, "badge_awards"):
        n = B.clean_name(r["_Name"])
        if n is None or r["_Date"] is None:
            continue
        counts[n] += 1
        key = (r["_Date"], r["_Id"] is None, r["_Id"] if r["_Id"] is not None else big,
               r["_UserId"] is None, r["_UserId"] if r["_UserId"] is not None else big)
        if n not in best or key < best[n][0]:
            best[n] = (key, r)
    want = [(n, r["_Date"], r["_Id"], r["_UserId"], counts[n]) for n, (_, r) in best.items()]
    assert _bag(R.first_award_per_badge(spark, tables).collect()) == _bag(want)


def test_name_class_conflicts(spark, tables):
    classes, counts = defaultdict(set), Counter()
    for r in B.rows(tables, "badge_awards"):
        n = B.clean_name(r["_Name"])
        if n is None:
            continue
        counts[n] += 1
        if r["_Class"] is not None:
            classes[n].add(r["_Class"])
    want = [(n, sorted(c), counts[n]) for n, c in classes.items() if len(c) >= 2]
    assert _bag(R.name_class_conflicts(spark, tables).collect()) == _bag(want)


def test_tag_flag_conflicts(spark, tables):
    flags = defaultdict(Counter)
    for r in B.rows(tables, "badge_awards"):
        n = B.clean_name(r["_Name"])
        if n is not None:
            flags[n][r["_TagBased"]] += 1
    want = [(n, f[True], f[False], f[None]) for n, f in flags.items() if f[True] and f[False]]
    assert _bag(R.tag_flag_conflicts(spark, tables).collect()) == _bag(want)


def test_badge_clean_publish_job(spark, tables):
    want = [
        (r["_Id"], r["_UserId"], B.clean_name(r["_Name"]), r["_Date"], r["_Class"], r["_TagBased"],
         B.utc_year(r["_Date"]))
        for r in B.rows(tables, "badge_awards")
    ]
    got = PJ.badge_clean_publish_job(spark, tables)
    assert got.columns == ["id", "user_id", "name", "date", "badge_class", "tag_based", "badge_year"]
    assert _bag(got.collect()) == _bag(want)


def test_lenient_standardize(spark, tables):
    want = [B.lenient_row(r) for r in B.rows(tables, "badge_attr_strings")]
    assert _bag(R.lenient_standardize(spark, tables).collect()) == _bag(want)


def test_type_conformance_and_nonconforming_values(spark, tables):
    bad = B.nonconforming(tables)
    got = Counter({(r.column_name, r.value): r.n_rows for r in R.nonconforming_values(spark, tables).collect()})
    assert got == bad
    raw = B.rows(tables, "badge_attr_strings")
    for r in R.type_conformance(spark, tables).collect():
        assert r.n_values == sum(x[r.column_name] is not None for x in raw)
        assert r.n_uncastable == sum(n for (c, _), n in bad.items() if c == r.column_name)


def test_approximate_distinct_counts(spark, tables):
    raw = B.rows(tables, "badge_awards")
    for fn, col in [(R.approx_distinct_names, "_Name"), (R.approx_distinct_users, "_UserId")]:
        exact = len({r[col] for r in raw if r[col] is not None})
        est = fn(spark, tables).first()[0]
        assert abs(est - exact) <= (0 if exact < 100 else 0.1 * exact)


def _rank_ok(values, q, v, tol=0.01):
    n = len(values)
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    lo, hi = q * n - tol * n, q * n + tol * n
    return at_or_below >= lo - 1 and below <= hi + 1


def test_approx_date_quantiles(spark, tables):
    dates = sorted(r["_Date"] for r in B.rows(tables, "badge_awards") if r["_Date"] is not None)
    got = R.approx_date_quantiles(spark, tables).orderBy("q").collect()
    assert [r.q for r in got] == [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    assert got[0].date_q == dates[0].replace(tzinfo=None) and got[-1].date_q == dates[-1].replace(tzinfo=None)
    naive = [d.replace(tzinfo=None) for d in dates]
    for r in got:
        assert r.date_q in set(naive) and _rank_ok(naive, r.q, r.date_q)
    assert [r.date_q for r in got] == sorted(r.date_q for r in got)


def test_approx_awards_per_user_quantiles(spark, tables):
    per = Counter(r["_UserId"] for r in B.rows(tables, "badge_awards") if r["_UserId"] is not None)
    ks = sorted(per.values())
    got = R.approx_awards_per_user_quantiles(spark, tables).orderBy("q").collect()
    assert got[-1].awards_q == ks[-1]
    for r in got:
        assert r.awards_q in set(ks) and _rank_ok(ks, r.q, r.awards_q)


def test_approx_top_names(spark, tables):
    raw = B.rows(tables, "badge_awards")
    n = len(raw)
    counts = Counter(r["_Name"] for r in raw)
    got = {r._Name: r.n_rows_est for r in R.approx_top_names(spark, tables).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.005 * n
