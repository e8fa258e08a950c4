"""The high-dimensional propensity score of Schneeweiss et al. (2009).

Claims contain many codes that investigators would not prespecify as covariates, but that are
proxies for frailty, access to care and other unmeasured confounders. The method treats every code
from every data source as a candidate covariate and selects those with the greatest potential bias.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    collect_list,
    concat_ws,
    exp,
    expr,
    lit,
    zip_with,
)

from claimloom.functions.confidence import ratio_confidence_interval
from claimloom.models.propensity import (
    MODEL_TERMS,
    admission_risks,
    propensity_scores,
    explode_weightings,
    with_stabilized_weights,
)
from claimloom.operators.covariates import screen_confounders
from claimloom.operators.skew import join_lookup
from claimloom.session import run_concurrently
from claimloom.sources.scratch import materialize

_CODE_KEY = ["source", "code"]
_WEIGHTINGS = {
    "crude": "1D",
    "investigator": "investigator_weight",
    "high_dimensional": "weight",
}


def candidate_covariates(codes: DataFrame) -> DataFrame:
    """Generate up to three covariates per code, of the form "code on at least ``min_days`` days".

    The thresholds are one day, and the median and upper quartile among members with the code. No
    prevalence filter is applied. ``codes`` is the output of ``baseline_codes``.
    """
    thresholds = "array_distinct(array(1L, ceil(quartiles[0]), ceil(quartiles[1])))"
    return (
        codes.groupBy(*_CODE_KEY)
        .agg(expr("percentile(n_days, array(0.5D, 0.75D)) as quartiles"))
        .selectExpr(*_CODE_KEY, f"explode({thresholds}) as min_days")
    )


def select_covariates(
    codes: DataFrame, members: DataFrame, n_covariates: int = 300
) -> DataFrame:
    """Select the candidates with the greatest potential bias and add a ``covariate`` name column."""
    member_covariates = _match_member_covariates(codes, candidate_covariates(codes))
    sort_keys = [expr("abs(ln(bias))").desc(), *_CODE_KEY, "min_days"]
    return (
        screen_confounders(member_covariates, members, [*_CODE_KEY, "min_days"])
        .orderBy(*sort_keys)
        .limit(n_covariates)
        .withColumn("covariate", concat_ws(":", "min_days", *_CODE_KEY))
    )


def estimate_effect(
    members: DataFrame,
    codes: DataFrame,
    day: int = 365,
    n_covariates: int = 300,
    penalty: float = 4.0,
) -> DataFrame:
    """Estimate the risk ratio of admission by ``day`` under three treatment models.

    ``crude`` is unadjusted, ``investigator`` adjusts for the six baseline covariates, and
    ``high_dimensional`` also adjusts for the selected codes. ``mean_code_smd`` and ``max_code_smd``
    measure how well each balances the selected codes. The ridge ``penalty`` encodes a prior that
    one code rarely triples the odds of treatment; it stabilizes the weights in small cohorts and
    has less effect as the cohort grows.
    """
    investigator_scores, (member_covariates, covariate_names) = run_concurrently(
        members.sparkSession,
        lambda: propensity_scores(members),
        lambda: _select_member_covariates(codes, members, n_covariates),
    )
    model_input = (
        investigator_scores.drop("propensity")
        .withColumnRenamed("weight", "investigator_weight")
        .join(member_covariates, "bene_id", "left")
        .withColumn("held", expr("coalesce(held, array())"))
    )
    weighted = with_stabilized_weights(
        materialize(model_input, "code-holders"),
        lambda rows: _add_propensity(rows, covariate_names, penalty),
    )
    return (
        admission_risks(weighted, _WEIGHTINGS, [day])
        .join(_code_balance(weighted), "weighting", "left")
        .withColumns(ratio_confidence_interval("risk_ratio", "log_ratio_se"))
        .selectExpr(
            "weighting as model",
            f"case weighting when 'crude' then 0 when 'investigator' then {len(MODEL_TERMS)}"
            f" else {len(MODEL_TERMS) + len(covariate_names)} end as n_covariates",
            "risk_treated",
            "risk_untreated",
            "risk_ratio",
            "ci_low",
            "ci_high",
            "mean_code_smd",
            "max_code_smd",
        )
    )


def _match_member_covariates(codes: DataFrame, covariates: DataFrame) -> DataFrame:
    """Return one row per member and covariate whose ``min_days`` threshold the member meets."""
    return join_lookup(codes, covariates, _CODE_KEY).filter("n_days >= min_days")


def _select_member_covariates(
    codes: DataFrame, members: DataFrame, n_covariates: int
) -> tuple[DataFrame, list[str]]:
    """Return each member's selected covariates and the sorted names of all selected covariates."""
    codes = materialize(codes, "baseline-codes")
    selected = materialize(
        select_covariates(codes, members, n_covariates), "selected-codes"
    )
    by_member = _match_member_covariates(codes, selected).groupBy("bene_id")
    member_covariates = by_member.agg(collect_list("covariate").alias("held"))
    return member_covariates, sorted(row.covariate for row in selected.collect())


def _add_propensity(
    df: DataFrame, covariate_names: list[str], penalty: float
) -> DataFrame:
    """Add ``propensity``, fitted on the baseline covariates and sparse indicators for ``held``."""
    terms = {f"_{name}": expr(f"double({sql})") for name, sql in MODEL_TERMS.items()}
    vectorizer = CountVectorizerModel.from_vocabulary(
        covariate_names or ["none"], "held", "_codes"
    )
    assembler = VectorAssembler(inputCols=[*terms, "_codes"], outputCol="features")
    labelled = df.withColumns({**terms, "label": expr("double(treated)")})
    training = assembler.transform(vectorizer.transform(labelled))
    regression = LogisticRegression(
        regParam=penalty / df.count(), standardization=False
    )
    model = regression.fit(training)
    # Score with column expressions: the model references its SparkSession, which cannot be
    # serialized to tasks once an Observation has been used on it.
    coefficients = lit(model.coefficients.toArray().tolist())
    products = zip_with(
        vector_to_array("features"), coefficients, lambda x, beta: x * beta
    )
    log_odds = aggregate(products, lit(model.intercept), lambda acc, x: acc + x)
    return training.select(*df.columns, (1 / (1 + exp(-log_odds))).alias("propensity"))


def _code_balance(weighted: DataFrame) -> DataFrame:
    """Compute the codes' mean and maximum absolute standardized mean difference per weighting."""
    # Append a sentinel covariate "all" to every member; its sums are the two weighted group sizes.
    prevalence = "try_divide({0}, max({0}) over (partition by weighting))"
    crude_sd = "max(if(weighting = 'crude', sd, 0)) over (partition by covariate)"
    return (
        explode_weightings(weighted, _WEIGHTINGS)
        .selectExpr("*", "explode(array_append(held, 'all')) as covariate")
        .groupBy("weighting", "covariate")
        .agg(expr("sum(if(treated, w, 0)) as w1"), expr("sum(if(treated, 0, w)) as w0"))
        .selectExpr(
            "*", f"{prevalence.format('w1')} as p1", f"{prevalence.format('w0')} as p0"
        )
        .filter("covariate != 'all'")
        .selectExpr("*", "sqrt((p1 * (1 - p1) + p0 * (1 - p0)) / 2) as sd")
        .selectExpr("weighting", f"try_divide(abs(p1 - p0), {crude_sd}) as smd")
        .groupBy("weighting")
        .agg(avg("smd").alias("mean_code_smd"), F.max("smd").alias("max_code_smd"))
    )
