"""Badge suggestions: the gap rule against plain Python, and the job's result on a year kept back."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from rowsmith.operators import suggestions as S
from rowsmith.plans import suggestions as P
from rowsmith.sources.tables import badge_awards
from tests import brute as B


def test_users_get_the_most_held_names_they_lack(spark):
    rng = random.Random(5)
    names = [chr(97 + i) for i in range(12)]
    held = {user: set(rng.sample(names, rng.randint(1, 12))) for user in range(60)}
    holders = Counter(n for own in held.values() for n in own)
    best = sorted(names, key=lambda n: (-holders[n], n))
    want = {(u, i + 1, n) for u, own in held.items() for i, n in enumerate([n for n in best if n not in own][:5])}
    frame = spark.createDataFrame([(u, n, 0) for u, own in held.items() for n in own], "user_id long, name string, group int")
    got = [tuple(r) for r in S.suggest(frame, S.popularity(frame)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert S.suggest(frame.limit(0), S.popularity(frame)).count() == 0


def test_suggestions_on_a_year_kept_back(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.01")
    awards = badge_awards(spark, tables)
    got = P.run_suggestions(awards, f"{tmp_path}/a").collect()
    held, earned = defaultdict(set), set()
    for r in B.rows(tables, "badge_awards"):
        name = r["_Name"] and B.clean_name(r["_Name"])
        if name and name not in P.is_placeholder.__defaults__[0] and r["_UserId"] is not None and r["_Date"] is not None:
            if r["_Date"] < P.CUT:
                held[r["_UserId"]].add(name)
            elif r["_Date"] < P.CUT + timedelta(days=365):
                earned.add((r["_UserId"], name))
    known = set().union(*held.values())
    suggested = defaultdict(list)
    for r in sorted(got):
        assert r.name in known - held[r.user_id] and r.was_earned == ((r.user_id, r.name) in earned)
        suggested[r.user_id].append(r.rank)
    assert all(suggested[u] == list(range(1, min(5, len(known - own)) + 1)) for u, own in held.items() if own)
    quality = spark.read.parquet(f"{tmp_path}/a/quality").first()
    assert quality.earned == sum(r.was_earned for r in got)
    assert quality.earned >= 0.95 * quality.earned_by_popularity - 2 * quality.earned_by_popularity ** 0.5
    # Later awards change nothing, and the stored model serves other dumps.
    again = P.suggest_with_stored_model(awards.where(F.col("_Date") < F.lit(P.CUT)), f"{tmp_path}/a/model", P.CUT)
    assert sorted(map(tuple, again.collect())) == sorted((r.user_id, r.rank, r.name) for r in got)
