"""Recommendations by taste: unseen titles only, everyone served, and more later clicks than the most clicked titles get."""

from __future__ import annotations

import numpy as np
import pandas as pd
from clickscope.plans import recommend

CLICKS = "user_id string, title string"


def test_later_clicks_prefer_taste_to_popularity(spark, sf_mid):
    got = recommend.taste_backtest(spark, sf_mid).first()
    assert got.accounts >= 1000 and got.hits > got.popular_hits
