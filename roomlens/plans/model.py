"""Linear nightly-price model fitted from sufficient statistics.

Ordinary least squares of price on an intercept, bedrooms, bathrooms,
accommodates and one indicator per room type and per area (the alphabetically
first level of each is the baseline).  Because the indicators are one-hot, the
normal equations only need, per (room type, area) cell, the sums of 1, x, x*x',
y and x*y over the three numeric regressors.  Spark computes those sums in one
combinable aggregate (one row per cell, however many listings there are); the
small system is then solved for the minimum-norm least-squares coefficients.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomlens.functions.values import parse_money
from roomlens.operators.bounded import collect_small

NUMERIC = ["bedrooms", "bathrooms", "accommodates"]
MAX_CELLS = 1_000_000


def training_rows(current: DataFrame) -> DataFrame:
    priced = current.select(
        parse_money("price").cast("double").alias("y"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC],
        "room_type",
        F.col("neighbourhood_cleansed").alias("area"),
    )
    keep = F.col("y") > 0
    for c in NUMERIC:
        keep = keep & F.col(c).isNotNull()
    return priced.filter(keep)


def cell_statistics(rows: DataFrame) -> DataFrame:
    """Per (room_type, area): count, sums of regressors, their products, y and x*y."""
    sums = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")]
    for i, a in enumerate(NUMERIC):
        sums.append(F.sum(a).alias(f"s_{a}"))
        sums.append(F.sum(F.col(a) * F.col("y")).alias(f"sy_{a}"))
        for b in NUMERIC[i:]:
            sums.append(F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}"))
    return rows.groupBy("room_type", "area").agg(*sums)


def solve(cells: list, room_levels: list, area_levels: list) -> tuple[list[str], np.ndarray, int]:
    """Assembles X'X and X'y from the cell sums and returns the minimum-norm solution."""
    terms = ["intercept", *NUMERIC] + [f"room_type={r}" for r in room_levels[1:]] + [f"area={a}" for a in area_levels[1:]]
    index = {t: i for i, t in enumerate(terms)}
    p = len(terms)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    total = 0
    for c in cells:
        n = c["n"]
        total += n
        active = [0]
        if c["room_type"] != room_levels[0]:
            active.append(index[f"room_type={c['room_type']}"])
        if c["area"] != area_levels[0]:
            active.append(index[f"area={c['area']}"])
        num_idx = {a: index[a] for a in NUMERIC}
        # constant-by-constant blocks (intercept and indicators are 1 on the whole cell)
        for i in active:
            xty[i] += c["sy"]
            for j in active:
                xtx[i, j] += n
            for a in NUMERIC:
                xtx[i, num_idx[a]] += c[f"s_{a}"]
                xtx[num_idx[a], i] += c[f"s_{a}"]
        for ai, a in enumerate(NUMERIC):
            xty[num_idx[a]] += c[f"sy_{a}"]
            for b in NUMERIC[ai:]:
                v = c[f"s_{a}_{b}"]
                xtx[num_idx[a], num_idx[b]] += v
                if a != b:
                    xtx[num_idx[b], num_idx[a]] += v
    coef = np.linalg.pinv(xtx, rcond=1e-12, hermitian=True) @ xty if p else np.zeros(0)
    return terms, coef, total


def price_model(spark: SparkSession, current: DataFrame) -> DataFrame:
    """(term, coefficient, training_rows) of the least-squares price model."""
    rows = training_rows(current)
    cells = collect_small(cell_statistics(rows), MAX_CELLS, "price model cell table")
    room_levels = sorted({c["room_type"] for c in cells if c["room_type"] is not None})
    area_levels = sorted({c["area"] for c in cells if c["area"] is not None})
    cells = [c for c in cells if c["room_type"] is not None and c["area"] is not None]
    if not cells:
        return spark.createDataFrame([], "term string, coefficient double, training_rows bigint")
    terms, coef, total = solve(cells, room_levels, area_levels)
    data = [(t, float(v), int(total)) for t, v in zip(terms, coef)]
    return spark.createDataFrame(data, "term string, coefficient double, training_rows bigint")
