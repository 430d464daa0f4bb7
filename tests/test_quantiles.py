import math
import random

from ridelens.operators.quantiles import exact_quantiles, relative_quantiles


def lower_quantile(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]


def _data(spark, seed=3):
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None]:
        for _ in range(rnd.randint(50, 400)):
            v = rnd.choice([0.0, 0.0, round(rnd.expovariate(1 / 300), 6), 60.0, 1e-6, 12345.678901])
            rows.append((g, v))
    return rows, spark.createDataFrame(rows, "g string, v double")


QS = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}


def test_exact_quantiles_match_sorting(spark):
    rows, df = _data(spark)
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", QS).collect()}
    for g in ["a", "b", None]:
        vals = [v for k, v in rows if k == g]
        assert got[g]["n"] == len(vals)
        for name, q in QS.items():
            assert got[g][name] == lower_quantile(vals, q), (g, name)


def test_relative_quantiles_within_one_percent(spark):
    rows, df = _data(spark, seed=4)
    got = {r["g"]: r for r in relative_quantiles(df, ["g"], "v", QS).collect()}
    for g in ["a", "b", None]:
        vals = [v for k, v in rows if k == g]
        for name, q in QS.items():
            want = lower_quantile(vals, q)
            assert math.isclose(got[g][name], want, rel_tol=0.0101, abs_tol=1e-12), (g, name, got[g][name], want)
