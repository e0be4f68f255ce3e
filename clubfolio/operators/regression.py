"""Ordinary least squares of a return on an intercept and three factors, per group.

Each fit is reduced to moments - count, means, population covariances of
the factors and their covariances with the response - with Spark's
mergeable aggregates, so every group is fitted in one pass with constant
state and a partial aggregate before the shuffle.  The same moment
expressions work over a window frame for trailing-window fits.  The 3x3
system is solved in closed form as column expressions:

    b = C^-1 c            alpha = mean(y) - m.b
    SST = n var(y)        ESS = n (b.c)          SSR = max(SST - ESS, 0)
    se(b_j) = sqrt(s2/n C^-1[j,j])    se(alpha) = sqrt(s2/n (1 + m' C^-1 m))

with ``s2 = SSR / (n - 4)``.  A fit is 'insufficient_data' when n <= 4 and
'collinear' when det(C) is below 1e-12 times the product of its diagonal;
its numbers are then null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubfolio.functions import stats

FACTORS = ("mkt_rf", "smb", "hml")
TERMS = ("alpha", "mkt_rf", "smb", "hml")
K = 3


def moment_exprs(y: str = "excess_return", xs=FACTORS) -> dict[str, Column]:
    """Aggregate expressions of the fit's sufficient statistics."""
    x1, x2, x3 = xs
    e = {
        "n": F.count(F.lit(1)),
        "my": F.avg(y),
        "m1": F.avg(x1), "m2": F.avg(x2), "m3": F.avg(x3),
        "c11": F.var_pop(x1), "c22": F.var_pop(x2), "c33": F.var_pop(x3),
        "c12": F.covar_pop(x1, x2), "c13": F.covar_pop(x1, x3), "c23": F.covar_pop(x2, x3),
        "cy1": F.covar_pop(x1, y), "cy2": F.covar_pop(x2, y), "cy3": F.covar_pop(x3, y),
        "vy": F.var_pop(y),
    }
    return e


def moments(df: DataFrame, keys, y: str = "excess_return", xs=FACTORS) -> DataFrame:
    """One row of moments per group."""
    return df.groupBy(*keys).agg(*[v.alias(k) for k, v in moment_exprs(y, xs).items()])


def rolling_moments(df: DataFrame, keys, order: Column, lower: int, y: str = "excess_return",
                    xs=FACTORS) -> DataFrame:
    """Moments over a trailing range frame ``[order + lower, order]`` per row."""
    w = Window.partitionBy(*keys).orderBy(order).rangeBetween(lower, 0)
    return df.select(*df.columns, *[v.over(w).alias(k) for k, v in moment_exprs(y, xs).items()])


def solve(m: DataFrame) -> DataFrame:
    """Add coefficients, sums of squares, standard errors and status to a moments table."""
    c = F.col
    det = (
        c("c11") * (c("c22") * c("c33") - c("c23") * c("c23"))
        - c("c12") * (c("c12") * c("c33") - c("c23") * c("c13"))
        + c("c13") * (c("c12") * c("c23") - c("c22") * c("c13"))
    )
    prod = c("c11") * c("c22") * c("c33")
    status = (
        F.when(c("n") <= K + 1, F.lit("insufficient_data"))
        .when((prod <= 0) | (c("_det") < F.lit(1e-12) * prod), F.lit("collinear"))
        .otherwise(F.lit("ok"))
    )
    m = m.withColumn("_det", det).withColumn("status", status)
    ok = c("status") == F.lit("ok")
    inv = {
        "i11": (c("c22") * c("c33") - c("c23") * c("c23")),
        "i12": (c("c13") * c("c23") - c("c12") * c("c33")),
        "i13": (c("c12") * c("c23") - c("c13") * c("c22")),
        "i22": (c("c11") * c("c33") - c("c13") * c("c13")),
        "i23": (c("c12") * c("c13") - c("c11") * c("c23")),
        "i33": (c("c11") * c("c22") - c("c12") * c("c12")),
    }
    m = m.withColumns({k: F.when(ok, F.try_divide(v, c("_det"))) for k, v in inv.items()})
    m = m.withColumns({
        "b1": c("i11") * c("cy1") + c("i12") * c("cy2") + c("i13") * c("cy3"),
        "b2": c("i12") * c("cy1") + c("i22") * c("cy2") + c("i23") * c("cy3"),
        "b3": c("i13") * c("cy1") + c("i23") * c("cy2") + c("i33") * c("cy3"),
    })
    m = m.withColumns({
        "b0": c("my") - c("m1") * c("b1") - c("m2") * c("b2") - c("m3") * c("b3"),
        "sst": F.when(ok, c("n") * c("vy")),
        "ess_raw": c("n") * (c("b1") * c("cy1") + c("b2") * c("cy2") + c("b3") * c("cy3")),
        "df_resid": (c("n") - F.lit(K + 1)).cast("long"),
    })
    m = m.withColumn("ssr", F.greatest(c("sst") - c("ess_raw"), F.lit(0.0)))
    m = m.withColumn("ess", c("sst") - c("ssr"))
    m = m.withColumn("s2", F.try_divide(c("ssr"), c("df_resid")))
    quad = (
        c("m1") * c("m1") * c("i11") + c("m2") * c("m2") * c("i22") + c("m3") * c("m3") * c("i33")
        + F.lit(2.0) * (c("m1") * c("m2") * c("i12") + c("m1") * c("m3") * c("i13")
                        + c("m2") * c("m3") * c("i23"))
    )
    s2n = F.try_divide(c("s2"), c("n"))
    m = m.withColumns({
        "se0": F.sqrt(s2n * (F.lit(1.0) + quad)),
        "se1": F.sqrt(s2n * c("i11")),
        "se2": F.sqrt(s2n * c("i22")),
        "se3": F.sqrt(s2n * c("i33")),
    })
    return m


def coefficient_table(fits: DataFrame, keys, with_inference: bool = True) -> DataFrame:
    """One row per group and term: coef, std_err, t_stat (and p_value, interval)."""
    keys = list(keys)
    rows = F.explode(F.array(*[
        F.struct(F.lit(term).alias("term"), F.lit(i).alias("ord"),
                 F.col(f"b{i}").alias("coef"), F.col(f"se{i}").alias("std_err"))
        for i, term in enumerate(TERMS)
    ])).alias("t")
    out = fits.select(*keys, "n", "df_resid", "status", rows).select(
        *keys, "n", "df_resid", "status", "t.term", "t.ord", "t.coef", "t.std_err"
    )
    out = out.withColumn("t_stat", F.try_divide(F.col("coef"), F.col("std_err")))
    if with_inference:
        crit = stats.t_975(F.col("df_resid"))
        out = out.withColumn("t_crit", F.when(F.col("status") == "ok", crit))
        out = out.withColumns({
            "p_value": stats.t_two_sided_p(F.col("t_stat"), F.col("df_resid")),
            "ci_low": F.col("coef") - F.col("t_crit") * F.col("std_err"),
            "ci_high": F.col("coef") + F.col("t_crit") * F.col("std_err"),
        })
    return out


def fit_statistics(fits: DataFrame, keys) -> DataFrame:
    """R², adjusted R², F test, log-likelihood, AIC and BIC per group."""
    c = F.col
    ok = c("status") == F.lit("ok")
    r2 = F.try_divide(c("ess"), c("sst"))
    f_stat = F.try_divide(c("ess") / F.lit(float(K)), c("s2"))
    log_lik = -c("n") / F.lit(2.0) * (F.lit(math.log(2 * math.pi)) + F.log(F.try_divide(c("ssr"), c("n")))
                                      + F.lit(1.0))
    out = fits.select(
        *keys, c("n").cast("long").alias("n_obs"), F.lit(K).alias("df_model"),
        F.when(ok, c("df_resid")).alias("df_resid"),
        F.when(ok, r2).alias("r2"),
        F.when(ok, F.lit(1.0) - F.try_divide((F.lit(1.0) - r2) * (c("n") - 1), c("df_resid"))).alias("adj_r2"),
        F.when(ok, f_stat).alias("f_stat"),
        F.when(ok, log_lik).alias("log_lik"),
        "status",
    )
    out = out.withColumns({
        "f_p_value": stats.f_upper_p(c("f_stat"), F.lit(K), c("df_resid")),
        "aic": F.lit(-2.0) * c("log_lik") + F.lit(2.0 * (K + 1)),
        "bic": F.lit(-2.0) * c("log_lik") + F.lit(float(K + 1)) * F.log(c("n_obs").cast("double")),
    })
    return out.select(*keys, "n_obs", "df_model", "df_resid", "r2", "adj_r2", "f_stat",
                      "f_p_value", "log_lik", "aic", "bic", "status")


def fitted_values(rows: DataFrame, fits: DataFrame, keys, y: str = "excess_return",
                  xs=FACTORS) -> DataFrame:
    """Rows of 'ok' fits with fitted values and residuals."""
    keys = list(keys)
    coef = fits.filter(F.col("status") == "ok").select(*keys, "b0", "b1", "b2", "b3")
    x1, x2, x3 = xs
    fitted = F.col("b0") + F.col("b1") * F.col(x1) + F.col("b2") * F.col(x2) + F.col("b3") * F.col(x3)
    return rows.join(coef, keys).withColumn("fitted", fitted).withColumn(
        "residual", F.col(y) - F.col("fitted")
    )


def residual_diagnostics(rows: DataFrame, fits: DataFrame, keys, order: str = "month",
                         y: str = "excess_return", xs=FACTORS) -> DataFrame:
    """Durbin-Watson, skew, kurtosis, Jarque-Bera, omnibus and condition number per group.

    Residuals are one row per group and month, so the ordered window that
    differences them is bounded by the group's months.
    """
    keys = list(keys)
    x1, x2, x3 = xs
    res = fitted_values(rows, fits, keys, y, xs)
    w = Window.partitionBy(*keys).orderBy(order)
    res = res.withColumn("d", F.col("residual") - F.lag("residual").over(w))
    agg = res.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("d") * F.col("d")).alias("sdd"),
        F.sum(F.col("residual") * F.col("residual")).alias("see"),
        F.skewness("residual").alias("skew"),
        (F.kurtosis("residual") + F.lit(3.0)).alias("kurtosis"),
        F.sum(x1).alias("s1"), F.sum(x2).alias("s2"), F.sum(x3).alias("s3"),
        F.sum(F.col(x1) * F.col(x1)).alias("s11"), F.sum(F.col(x1) * F.col(x2)).alias("s12"),
        F.sum(F.col(x1) * F.col(x3)).alias("s13"), F.sum(F.col(x2) * F.col(x2)).alias("s22"),
        F.sum(F.col(x2) * F.col(x3)).alias("s23"), F.sum(F.col(x3) * F.col(x3)).alias("s33"),
    )
    c = F.col
    n = c("n").cast("double")
    jb = n / 6.0 * (c("skew") * c("skew") + (c("kurtosis") - 3.0) * (c("kurtosis") - 3.0) / 4.0)
    # D'Agostino's skewness statistic.
    beta2 = (F.lit(3.0) * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
             / ((n - 2) * (n + 5) * (n + 7) * (n + 9)))
    w2 = F.lit(-1.0) + F.sqrt(F.lit(2.0) * (beta2 - 1))
    delta = F.lit(1.0) / F.sqrt(F.lit(0.5) * F.log(w2))
    alpha = F.sqrt(F.lit(2.0) / (w2 - 1))
    yv = c("skew") * F.sqrt((n + 1) * (n + 3) / (F.lit(6.0) * (n - 2)))
    z1 = delta * F.asinh(yv / alpha)
    # Anscombe-Glynn kurtosis statistic.
    e_b2 = F.lit(3.0) * (n - 1) / (n + 1)
    var_b2 = F.lit(24.0) * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    x = (c("kurtosis") - e_b2) / F.sqrt(var_b2)
    sb1 = (F.lit(6.0) * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
           * F.sqrt(F.lit(6.0) * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = F.lit(6.0) + F.lit(8.0) / sb1 * (F.lit(2.0) / sb1 + F.sqrt(F.lit(1.0) + F.lit(4.0) / (sb1 * sb1)))
    term1 = F.lit(1.0) - F.lit(2.0) / (F.lit(9.0) * a)
    denom = F.lit(1.0) + x * F.sqrt(F.lit(2.0) / (a - 4))
    term2 = F.cbrt((F.lit(1.0) - F.lit(2.0) / a) / denom)
    z2 = (term1 - term2) / F.sqrt(F.lit(2.0) / (F.lit(9.0) * a))
    omnibus = F.when(c("n") >= 8, z1 * z1 + z2 * z2)
    out = agg.select(
        *keys,
        F.try_divide(c("sdd"), c("see")).alias("durbin_watson"),
        "skew", "kurtosis",
        jb.alias("jarque_bera"),
        F.exp(-jb / 2.0).alias("jb_p_value"),
        omnibus.alias("omnibus"),
        F.exp(-omnibus / 2.0).alias("omnibus_p_value"),
        stats.condition_number(c("n"), c("s1"), c("s2"), c("s3"), c("s11"), c("s12"), c("s13"),
                               c("s22"), c("s23"), c("s33")).alias("cond_no"),
    )
    return out


def group_fit(df: DataFrame, keys, y: str = "excess_return", xs=FACTORS) -> DataFrame:
    """Moments and solved fit per group."""
    return solve(moments(df, keys, y, xs))
