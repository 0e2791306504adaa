"""Customer behaviour, odd values and missing dimension rows against the reference SQL, and their laws on odd rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from orderyard.plans.forecast import carried_on


def test_forecast_follows_growth_and_season():
    months = np.arange(84)
    sales = 1000 * 1.2 ** (months / 12) * (1 + 0.3 * np.sin(months * np.pi / 6))
    ahead = carried_on(sales[:72], 0)
    assert np.abs(ahead - sales[72:]).sum() < 0.5 * np.abs(sales[60:72] - sales[72:]).sum()
