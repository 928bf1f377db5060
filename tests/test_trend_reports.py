"""Volume anomalies and author tone against brute-force counts."""

from __future__ import annotations

import datetime
import math
import random

from article_mart.plans.summaries import volume_anomalies
from article_mart.schemas import ARTICLES


def _brute_force(rows, days, sigmas):
    daily = {}
    for source, ts in rows:
        if ts is None:
            continue
        key = (source if source is not None else "unknown", ts.date())
        daily[key] = daily.get(key, 0) + 1
    out = {}
    for source in {k[0] for k in daily}:
        dates = [d for s, d in daily if s == source]
        lo, hi = min(dates), max(dates)
        series = [
            daily.get((source, lo + datetime.timedelta(days=i)), 0) for i in range((hi - lo).days + 1)
        ]
        for i in range(days, len(series)):
            window = series[i - days : i]
            mean = sum(window) / days
            sd = math.sqrt(sum((x - mean) ** 2 for x in window) / days)
            if sd > 1e-12 and abs(series[i] - mean) >= sigmas * sd - 1e-9:
                out[(source, lo + datetime.timedelta(days=i))] = series[i]
    return out


def test_per_outlet_anomalies_match_brute_force(spark):
    rnd = random.Random(3)
    start = datetime.datetime(2024, 1, 1, 8, 0, 0)
    rows = []
    for day in range(90):
        # Made-up publishing pattern: a steady outlet with one burst and one empty day,
        # a sparse outlet, rows without an outlet and undated rows.
        steady = 0 if day == 60 else (12 if day == 45 else rnd.randint(2, 4))
        rows += [("steady", start + datetime.timedelta(days=day, minutes=m)) for m in range(steady)]
        if rnd.random() < 0.3:
            rows.append(("sparse", start + datetime.timedelta(days=day)))
        if rnd.random() < 0.5:
            rows.append((None, start + datetime.timedelta(days=day, hours=3)))
    rows += [("steady", None), (None, None)]
    full = [
        (i + 1, source, None, None, None, None, None, None, ts, None, None, None)
        for i, (source, ts) in enumerate(rows)
    ]
    df = spark.createDataFrame(full, ARTICLES)
    got = {
        (r.source_id, r.date_key): r.articles
        for r in volume_anomalies(df, ["source_id"], days=14, sigmas=3).collect()
    }
    expected = _brute_force(rows, 14, 3)
    assert got == expected
    assert ("steady", datetime.date(2024, 2, 15)) in got


def test_author_tone_against_brute_force(spark):
    from article_mart.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
    from article_mart.plans.articles import author_tone_vs_outlet

    rnd = random.Random(8)
    # Made-up bylines and headlines: two outlets, one without a slug, authors
    # above and below the threshold, and articles without an author.
    texts = {"positive": POSITIVE_WORDS[0], "negative": NEGATIVE_WORDS[0], "neutral": "plain"}
    rows = []
    for i in range(300):
        source = rnd.choice(["a", "b", None])
        author = "rare" if i % 50 == 1 else rnd.choice(["ann", "bob", "cy", None] if i % 7 else ["dee"])
        label = rnd.choice(list(texts))
        rows.append((source, author, label))
    full = [
        (i + 1, s, None, a, texts[lab], None, None, None, None, None, None, None)
        for i, (s, a, lab) in enumerate(rows)
    ]
    got = {
        (r.source_id, r.author): (r.articles, r.positive_share, r.source_positive_share)
        for r in author_tone_vs_outlet(spark.createDataFrame(full, ARTICLES), 5).collect()
    }
    expected = {}
    for source in {s if s is not None else "unknown" for s, _, _ in rows}:
        mine = [(a, lab) for s, a, lab in rows if (s if s is not None else "unknown") == source]
        source_share = sum(lab == "positive" for _, lab in mine) / len(mine)
        for author in {a for a, _ in mine if a is not None}:
            labs = [lab for a, lab in mine if a == author]
            if len(labs) >= 5:
                share = sum(lab == "positive" for lab in labs) / len(labs)
                expected[(source, author)] = (len(labs), share, source_share)
    assert len(expected) >= 9 and not any(author == "rare" for _, author in expected)
    assert got.keys() == expected.keys()
    for key, (n, share, source_share) in expected.items():
        assert got[key][0] == n
        assert abs(got[key][1] - share) < 1e-12 and abs(got[key][2] - source_share) < 1e-12
