"""Chain, gap and leader operators against brute force on random series with odd rows."""

import datetime as dt
import random

from urbanpulse.operators import chain_spells, chain_starts, gap_to_previous, top_with_ties


def random_members(seed: int, n_keys: int = 4, n: int = 400):
    rng = random.Random(seed)
    base = dt.datetime(2017, 8, 26, 22, 0)
    members = set()
    for _ in range(n):
        key = f"s{rng.randrange(n_keys)}"
        step = rng.randrange(0, 60)
        # Mostly on the 300 s grid, sometimes off it by a few seconds or microseconds.
        ts = base + dt.timedelta(seconds=300 * step)
        odd = rng.random()
        if odd < 0.1:
            ts += dt.timedelta(seconds=rng.randrange(1, 50))
        elif odd < 0.12:
            ts += dt.timedelta(microseconds=rng.randrange(1, 999))
        members.add((key, ts))
    return members


def brute_starts(members, step):
    return {(k, t) for k, t in members if (k, t - dt.timedelta(seconds=step)) not in members}


def brute_spells(members, step):
    out = set()
    for k, t in brute_starts(members, step):
        end, n = t, 1
        while (k, end + dt.timedelta(seconds=step)) in members:
            end += dt.timedelta(seconds=step)
            n += 1
        out.add((k, t, end, n))
    return out


def test_chain_starts_and_spells_match_brute_force(spark):
    for seed in range(3):
        members = random_members(seed)
        df = spark.createDataFrame(sorted(members), "name string, ts timestamp_ntz")
        starts = {(r.name, r.ts) for r in chain_starts(df, ["name"], "ts", 300).collect()}
        assert starts == brute_starts(members, 300)
        spells = {tuple(r) for r in chain_spells(df, ["name"], "ts", 300).collect()}
        assert spells == brute_spells(members, 300)
        covered = sum(r[3] for r in spells)
        assert covered == len(members)


def test_gap_to_previous_matches_brute_force_across_days(spark):
    members = random_members(7)
    rows = sorted(members) + sorted(members)[:20]
    df = spark.createDataFrame(rows, "name string, ts timestamp_ntz")
    expected = {}
    by_key = {}
    for k, t in sorted(members):
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        for i, t in enumerate(ts):
            gap = None if i == 0 else int((t - ts[i - 1]).total_seconds() // 1)
            expected[(k, t)] = gap
    for split in (True, False):
        got = {(r.name, r.ts): r.gap_s
               for r in gap_to_previous(df, ["name"], "ts", split_by_day=split).collect()}
        assert got == expected


def test_top_with_ties_keeps_every_leader(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 1, None), ("b", 2, 0)]
    df = spark.createDataFrame(rows, "k string, name int, score int")
    got = sorted(tuple(r) for r in top_with_ties(df, ["k"], "score").collect())
    assert got == [("a", 1, 5), ("a", 2, 5), ("b", 2, 0)]


def test_spells_spanning_several_days(spark):
    # An empty run from 22:00 on day 1 to 02:00 on day 3, plus a lone reading in between.
    start = dt.datetime(2017, 8, 1, 22, 0)
    members = {("s", start + dt.timedelta(seconds=300 * i)) for i in range(337)}
    members.add(("s", dt.datetime(2017, 8, 2, 12, 0, 30)))
    df = spark.createDataFrame(sorted(members), "name string, ts timestamp_ntz")
    spells = {tuple(r) for r in chain_spells(df, ["name"], "ts", 300).collect()}
    assert spells == brute_spells(members, 300)
    assert (("s", start, start + dt.timedelta(seconds=300 * 336), 337)) in spells
