"""The bootstrapped band against a brute-force bootstrap of the same groups."""

import numpy as np

from sunwind.operators.bootstrap import solar_hour_bootstrap_band
from sunwind.operators.gold import to_gold


def test_band_brackets_mean_and_matches_brute_force(spark, lake_small):
    gold = to_gold(spark.read.parquet(f"{lake_small}/observations.parquet"))
    band = solar_hour_bootstrap_band(gold, n_boot=2000).toPandas()
    again = solar_hour_bootstrap_band(gold.repartition(5), n_boot=2000).toPandas()
    merged = band.merge(again, on=["site", "hour"])
    assert np.allclose(merged["ci_low_x"], merged["ci_low_y"])
    assert (band["ci_low"] <= band["mean_solar"] + 1e-9).all()
    assert (band["mean_solar"] <= band["ci_high"] + 1e-9).all()
    rows = gold.where("hour BETWEEN 7 AND 18 AND solar_score IS NOT NULL").toPandas()
    rng = np.random.default_rng(7)
    big = band.sort_values("n", ascending=False).head(5)
    for _, r in big.iterrows():
        scores = rows[(rows.site == r.site) & (rows.hour == r.hour)].solar_score.to_numpy()
        assert len(scores) == r.n
        assert np.isclose(scores.mean(), r.mean_solar)
        means = rng.choice(scores, size=(4000, len(scores))).mean(axis=1)
        low, high = np.percentile(means, [2.5, 97.5])
        width = high - low
        assert abs(low - r.ci_low) < 0.15 * width + 1e-9
        assert abs(high - r.ci_high) < 0.15 * width + 1e-9
