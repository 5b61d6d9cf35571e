"""Pairs of badges, cohorts, the activity model, dump profiles and site dumps against plain Python or SQL."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators.affinity import frequent_pairs
from rowsmith.operators.cohorts import earning_times
from rowsmith.operators.releases import release_diff
from rowsmith.plans import award_analysis as A
from rowsmith.plans import site_dumps
from rowsmith.plans.badge_profile import badge_dump_profile_job, run_dump_profile
from rowsmith.sources import replace
from rowsmith.sources.tables import badge_awards
from tests import brute as B
from tests.compare import assert_same, normalized

PLACEHOLDERS = {"nan", "null", "n/a", "na", "none", "-", ""}
CONTROL = "".join(map(chr, range(33)))


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def bag(rows) -> Counter:
    return Counter(normalized([tuple(r) for r in rows]))


def test_cohorts_equal_sql(spark, tables):
    assert_same(A.signup_cohort_activity(spark, tables), tables, A.SIGNUP_COHORT_ACTIVITY_SQL)


def test_pairs_equal_brute_force(spark, tables):
    held = defaultdict(set)
    for r in B.rows(tables, "badge_awards"):
        if r["_UserId"] is not None and r["_Name"] is not None:
            held[r["_UserId"]].add(B.clean_name(r["_Name"]))
    single = Counter(name for names in held.values() for name in names)
    pairs = Counter(pair for names in held.values() for pair in combinations(sorted(names, key=lambda s: s.encode()), 2))
    want = [(a, b, n, single[a], single[b], n * len(held) / (single[a] * single[b]))
            for (a, b), n in pairs.items() if 100 * n >= len(held)]
    assert bag(A.badge_pair_affinity(spark, tables).collect()) == bag(want)


def test_pairs_at_the_support_count(spark):
    rows = [(u, "a") for u in range(700)] + [(u, "b") for u in range(7)] + [(u, "c") for u in range(6)] + [(1, None), (None, "a")]
    found = frequent_pairs(spark.createDataFrame(rows, "u long, i string"), "u", "i", 0.01).collect()
    assert [tuple(r)[:5] for r in found] == [("a", "b", 7, 700, 7)]


def test_activity_model_ranks_and_ignores_the_future(spark, data_root, tmp_path):
    awards = badge_awards(spark, os.path.join(data_root, "sf0.01"))
    scores = {r.user_id: r.score for r in A.run_activity_model(awards, f"{tmp_path}/a").collect()}
    quality = spark.read.parquet(f"{tmp_path}/a/quality").first()
    assert quality.ranking >= quality.ranking_by_awards - 0.03
    assert abs(quality.mean_score - quality.active_share) < 0.1
    past = awards.where(F.col("_Date") < F.lit(A.ACTIVITY_CUT))
    alone = {r.user_id: r.score for r in A.run_activity_model(past, f"{tmp_path}/b").collect()}
    assert alone == pytest.approx(scores, abs=1e-6)
    again = A.score_with_stored_model(awards, f"{tmp_path}/a/model", A.ACTIVITY_CUT).collect()
    assert {r.user_id: r.score for r in again} == pytest.approx(scores)


def test_activity_model_without_awards_or_outcomes(spark, tmp_path):
    one = spark.createDataFrame([(1, datetime(2020, 1, 1, tzinfo=timezone.utc))], "_UserId long, _Date timestamp")
    assert A.run_activity_model(one.limit(0), f"{tmp_path}/none").count() == 0
    (row,) = A.run_activity_model(one, f"{tmp_path}/one").collect()
    assert 0 < row.score < 1 and not row.was_active


def test_release_diff_laws(spark):
    # Made-up rows: a repeated row, a changed one, a dropped one, and ids that are NULL.
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "x"), (None, "y")], "_Id long, v string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (None, "x"), (None, None)], "_Id long, v string")
    found = {tuple(r) for r in release_diff(old, new).collect()}
    assert found == {
        (1, "a", "update", 2, 1), (2, "b", "update", 1, 0), (2, "B", "update", 0, 1), (3, "c", "delete", 1, 0),
        (4, "d", "insert", 0, 1), (None, "y", "update", 1, 0), (None, None, "update", 0, 1)}
    swapped = {"insert": "delete", "delete": "insert", "update": "update"}
    assert {(i, v, swapped[c], n, o) for i, v, c, o, n in found} == {tuple(r) for r in release_diff(new, old).collect()}
    assert release_diff(old, old).count() == 0


def test_dump_profile_equals_plain_python(spark, tables):
    rows, names = B.parsed_lines(tables), ["_Id", "_UserId", "_Date", "_Class", "_TagBased"]
    present = Counter()
    for line in B.rows(tables, "badge_xml_lines"):
        kind, attributes = B.classify_line(line["line"])
        if kind == "element":
            present.update(f"_{a}" for a in attributes)
    ids = Counter(r["_Id"] for r in rows)
    want = (
        len(rows), len({r["_Name"] for r in rows}), sum(n > 1 for n in ids.values()),
        sum(r["_Class"] not in (None, 1, 2, 3) for r in rows), sum(r["_Date"] is None for r in rows),
        sum(r["_UserId"] is None for r in rows), sum((r["_UserId"] or 0) < 0 for r in rows),
        sum(r["_Name"] is not None and r["_Name"] != r["_Name"].strip(" ") for r in rows),
        sum(present[c] - sum(r[c] is not None for r in rows) for c in names), len(B.corrupt_lines(tables)))
    assert [tuple(r) for r in badge_dump_profile_job(spark, tables).collect()] == [want]


def test_site_reports_equal_plain_python(spark, tables):
    report = defaultdict(Counter)
    listed, awards = set(), []
    for table, root, id_name, figures in (
        ("users_xml_lines", "users", "DisplayName", ("n_users", "corrupt_user_lines", "placeholder_user_names")),
        ("badge_xml_lines", "badges", "Name", ("n_awards", "corrupt_award_lines", "placeholder_badge_names")),
    ):
        for r in B.rows(tables, table):
            site = r["file_name"].rpartition("/")[0]
            kind, attributes = B.classify_line(r["line"], root)
            report[site][figures[0]] += kind == "element"
            report[site][figures[1]] += kind == "corrupt"
            if kind == "element":
                name = attributes.get(id_name)
                report[site][figures[2]] += name is not None and name.strip(CONTROL).lower() in PLACEHOLDERS
                if root == "users":
                    listed.add((site, B.parse_long(attributes.get("Id"))))
                else:
                    awards.append((site, B.parse_long(attributes.get("UserId"))))
    for site, user in awards:
        report[site]["unlisted_recipients"] += user is not None and (site, user) not in listed
    want = [(site, *[counts[f] for f in site_dumps.FIGURES]) for site, counts in report.items()]
    assert bag(site_dumps.site_dump_publish_job(spark, tables).collect()) == bag(want)


ROW = '<row Id="{}" UserId="7" Name="{}" Date="2020-01-02T03:04:05.000" Class="3" TagBased="False" />'
USER = '<row Id="7" AccountId="1" DisplayName="Ann" CreationDate="2019-01-02T03:04:05.000" />'


def write_site(folder, name: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "Badges.xml").write_text(f"<badges>\n{ROW.format(1, name)}\n<row Id=\n</badges>\n")
    (folder / "Users.xml").write_text(f"<users>\n{USER}\n</users>\n")


def test_both_tables_of_a_dump_are_published_or_none(spark, tmp_path, monkeypatch):
    write_site(tmp_path / "in" / "site", "Teacher")
    out = str(tmp_path / "out")
    (row,) = site_dumps.run_site_publish(spark, str(tmp_path / "in"), out).collect()
    assert tuple(row) == ("site", 1, 1, 1, 0, 0, 0, 0)
    write_site(tmp_path / "in" / "site", "None")
    renamed = replace.rename

    def fail_late(session, source, target):
        if ".publishing-" in source:
            raise OSError("made to fail")
        renamed(session, source, target)

    monkeypatch.setattr(replace, "rename", fail_late)
    with pytest.raises(OSError, match="made to fail"):
        site_dumps.run_site_publish(spark, str(tmp_path / "in"), out)
    assert [r.name for r in spark.read.parquet(f"{out}/awards").collect()] == ["teacher"]
    monkeypatch.undo()
    site_dumps.run_site_publish(spark, str(tmp_path / "in"), out)
    assert [(r.site, r.name) for r in spark.read.parquet(f"{out}/placeholders").collect()] == [("site", "none")]
    assert spark.read.parquet(f"{out}/awards").count() == spark.read.parquet(f"{out}/users").count() == 1


def test_profile_of_a_single_dump_file(spark, tmp_path):
    write_site(tmp_path / "site", " Teacher")
    (row,) = run_dump_profile(spark, str(tmp_path / "site" / "Badges.xml"), f"{tmp_path}/report").collect()
    assert (row.total_rows, row.padded_names, row.unreadable_values, row.corrupt_lines) == (1, 1, 0, 1)


def test_earning_times_equal_plain_python(spark, tables):
    signup, first = {}, {}
    awards = B.rows(tables, "badge_awards")
    for r in B.rows(tables, "site_users"):
        signup[r["_Id"]] = min(signup.get(r["_Id"], r["_CreationDate"]), r["_CreationDate"])
    for r in awards:
        user, date = r["_UserId"], r["_Date"]
        if user in signup and r["_Name"] is not None and date is not None and date >= signup[user]:
            key = B.clean_name(r["_Name"]), user
            first[key] = min(first.get(key, date), date)
    latest = max(r["_Date"] for r in awards if r["_Date"] is not None)
    observed = {user for user, date in signup.items() if (latest - date).days >= 365}
    waits = defaultdict(dict)
    for (name, user), date in first.items():
        waits[name][user] = (date - signup[user]).days
    want = [(name, len(w), sorted(w.values())[(len(w) - 1) // 2], len(observed),
             sum(d < 365 and u in observed for u, d in w.items()) / len(observed) if observed else None) for name, w in waits.items()]
    assert bag(A.badge_earning_times(spark, tables).collect()) == bag(want)


def test_earning_times_on_the_day_of_the_sign_up(spark):
    day = datetime(2020, 5, 1, tzinfo=timezone.utc)
    users = spark.createDataFrame([(1, day.replace(hour=12)), (2, day.replace(hour=12))], "_Id long, _CreationDate timestamp")
    times = [(1, 11), (1, 13), (2, 11)]
    awards = spark.createDataFrame([(u, day.replace(hour=h), "a") for u, h in times], "_UserId long, _Date timestamp, name string")
    assert [tuple(r) for r in earning_times(users, awards).collect()] == [("a", 1, 0, 0, None)]
    assert earning_times(users, awards.limit(0)).count() == 0


def test_people_across_sites_equal_plain_python(spark, tables):
    held, listed, joined = defaultdict(Counter), defaultdict(set), defaultdict(list)
    for r in B.rows(tables, "badge_xml_lines"):
        kind, attributes = B.classify_line(r["line"])
        if kind == "element":
            site = r["file_name"].rpartition("/")[0]
            held[site, B.parse_long(attributes.get("UserId"))].update(["all", B.parse_long(attributes.get("Class"))])
    for r in B.rows(tables, "users_xml_lines"):
        kind, attributes = B.classify_line(r["line"], "users")
        person = B.parse_long(attributes.get("AccountId")) if kind == "element" else None
        if person is not None:
            listed[person].add((r["file_name"].rpartition("/")[0], B.parse_long(attributes.get("Id"))))
            joined[person].append(B.parse_date(attributes.get("CreationDate")))
    want = []
    for person, accounts in listed.items():
        total, by_site = Counter(), Counter()
        for site, user in accounts:
            if user is not None:
                total.update(held[site, user])
                by_site[site] += held[site, user]["all"]
        most = sorted((-n, site.encode(), site) for site, n in by_site.items() if n)
        want.append((person, len({site for site, _ in accounts}), min((d for d in joined[person] if d is not None), default=None),
                     total["all"], total[1], total[2], total[3], len(most), most[0][2] if most else None))
    assert bag(site_dumps.network_account_awards(spark, tables).collect()) == bag(want)
