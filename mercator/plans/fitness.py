"""Export fitness of countries: how many categories they are specialised in, and how exclusive these are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 20
# How far below 1 an advantage may be rounded.
TOLERANCE = 1e-9


def country_export_fitness(advantages: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Fitness per country and year, from rows of revealed comparative advantage; it averages 1 in every year.

    A country's fitness is the sum of its categories' complexity. A category
    is the less complex the more countries of low fitness have it. Years are
    independent of each other, and a year has one row for each country and
    category, however many lines were delivered, so each is rated in one task.
    """

    def rate(year: pd.DataFrame) -> pd.DataFrame:
        country, names = pd.factorize(year["country_key"])
        category, categories = pd.factorize(year["category"])
        fitness, complexity = np.ones(len(names)), np.ones(len(categories))
        with np.errstate(divide="ignore"):
            for _ in range(rounds):
                summed = np.bincount(country, weights=complexity[category])
                complexity = 1 / np.bincount(category, weights=1 / fitness[country])
                fitness, complexity = summed / summed.mean(), complexity / complexity.mean()
        return pd.DataFrame({"country_key": names, "year": year["year"].iloc[0], "n_categories": np.bincount(country), "fitness": fitness})

    held = advantages.filter(~F.isnan("rca") & (F.col("rca") >= 1 - TOLERANCE)).select("country_key", "year", "category")
    return held.groupBy("year").applyInPandas(rate, "country_key string, year string, n_categories long, fitness double")
