"""Predict next-year outcomes from current-year features, using models trained on the prior year."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least, lit

from claimloom.functions.charlson import CONDITION_BITS, CONDITION_NAMES, charlson_score
from claimloom.models.newton import cached
from claimloom.operators.comorbidity import build_yearly_condition_masks
from claimloom.operators.persons import PERSON_YEAR
from claimloom.operators.staging import CHRONIC_FLAGS, StagedClaims
from claimloom.operators.utilization import compute_yearly_utilization
from claimloom.sources.scratch import materialize

_MONTH_COUNTS = ("part_a_months", "part_b_months", "part_d_months", "hmo_months")

# The yearly service count at which a person's own spending and the model get equal weight.
HALF_CREDIBILITY_SIZE = 1000


def _clamp_spending(amount: str) -> str:
    """Build a SQL expression that clamps an amount to a finite, non-negative range."""
    return f"least(greatest({amount}, 0), 1e15)"


# Feature expressions over the columns of ``yearly_features``. Each is finite for any source data.
FEATURES = (
    "if(age between 0 and 110, (age - 75) / 10, 0)",
    "female",
    "deceased",
    *(
        f"least(greatest(coalesce({months}, 0), 0), 12) / 12"
        for months in _MONTH_COUNTS
    ),
    *(f"{flag} is true" for flag in CHRONIC_FLAGS),
    *(
        f"coalesce(conditions, 0) & {CONDITION_BITS[name]} != 0"
        for name in CONDITION_NAMES
    ),
    *(
        f"ln(1 + {count})"
        for count in ("charlson_index", "n_inpatient", "n_outpatient", "n_fills")
    ),
    *(
        f"ln(1 + {_clamp_spending(amount)} / 100)"
        for amount in ("inpatient_paid", "outpatient_paid", "drug_cost")
    ),
)


def yearly_features(staged: StagedClaims, drop_copies: bool = True) -> DataFrame:
    """Build year-end features for each person and year, using only that year's data."""
    summaries = staged.beneficiaries.groupBy(*PERSON_YEAR).agg(
        expr("year - year(min(birth_dt)) as age"),
        expr("bool_or(sex <=> 'F') as female"),
        expr("bool_or(year(death_dt) <= year) is true as deceased"),
        *[expr(f"max({name}) as {name}") for name in (*_MONTH_COUNTS, *CHRONIC_FLAGS)],
    )
    return (
        compute_yearly_utilization(staged, drop_copies)
        .join(summaries, PERSON_YEAR)
        .join(build_yearly_condition_masks(staged.diagnoses), PERSON_YEAR, "left")
        .withColumn("charlson_index", charlson_score("conditions"))
    )


def admission_risk(
    features: DataFrame, inpatient: DataFrame, year: int = 2009
) -> DataFrame:
    """Predict the next-year admission ``risk`` for each person with a record in ``year``.

    The model is trained on the prior year, so ``admitted_next_year`` is a true held-out label.
    """
    admissions = inpatient.selectExpr(
        "bene_id", "year(from_dt) - 1 as year", "true as admitted"
    )
    labelled = (
        features.filter(f"year in ({year - 1}, {year})")
        .join(admissions.distinct(), PERSON_YEAR, "left")
        .selectExpr("*", "double(admitted is true) as label")
    )
    labelled = materialize(labelled, "admission-features")
    regression = GeneralizedLinearRegression(family="binomial", regParam=0.01)
    return _fit_and_predict(regression, labelled, year).selectExpr(
        "bene_id",
        "charlson_index",
        "label = 1 as admitted_next_year",
        "prediction as risk",
    )


def next_year_cost(features: DataFrame, year: int = 2009) -> DataFrame:
    """Return predicted and actual spending in ``year + 1`` for people with records in both years.

    A Tweedie model with a log link handles the many zeros and heavy right tail of spending.
    Negative totals (net refunds) are clamped to zero in training. The prediction is then blended
    with the person's own spending, using a credibility weight that grows with their service count.
    This barely affects a typical person, but keeps a catch-all id, far outside the model's range,
    at its true level.
    """
    next_year_spending = features.selectExpr(
        "bene_id", "year - 1 as year", "total_amount as actual_amount"
    )
    labelled = features.join(next_year_spending, PERSON_YEAR).selectExpr(
        "*", f"{_clamp_spending('actual_amount')} / 1000 as label"
    )
    regression = GeneralizedLinearRegression(
        family="tweedie", variancePower=1.5, linkPower=0, regParam=0.01
    )
    n_services = "(n_inpatient + n_outpatient + n_fills)"
    credibility = f"{n_services} / ({n_services} + {HALF_CREDIBILITY_SIZE})"
    prior_spending = _clamp_spending("total_amount")
    return _fit_and_predict(regression, labelled, year).selectExpr(
        "bene_id",
        "total_amount as prior_amount",
        "actual_amount",
        f"{credibility} * {prior_spending} + (1 - {credibility}) * 1000 * prediction as predicted_amount",
    )


def _fit_and_predict(
    regression: GeneralizedLinearRegression, labelled: DataFrame, year: int
) -> DataFrame:
    """Train on the rows of ``year - 1`` and add a ``prediction`` to the rows of ``year``.

    If the training label is constant, predict that value. If there are no training rows, predict 0.
    """
    input_cols = [f"_{i}" for i in range(len(FEATURES))]
    feature_exprs = [
        f"double({sql}) as {name}" for sql, name in zip(FEATURES, input_cols)
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="inputs")
    assembled_df = assembler.transform(labelled.selectExpr("*", *feature_exprs)).drop(
        *input_cols
    )
    scoring_df = assembled_df.filter(f"year = {year}")
    with cached(
        assembled_df.filter(f"year = {year - 1}").select("inputs", "label")
    ) as training_df:
        min_label, max_label = training_df.selectExpr(
            "min(label)", "max(label)"
        ).first()
        if min_label == max_label:
            return scoring_df.withColumn("prediction", lit(min_label or 0.0))
        # A constant feature, such as a flag never set in the training year, makes the fit singular.
        selector = VarianceThresholdSelector(featuresCol="inputs", outputCol="features")
        model = Pipeline(stages=[selector, regression]).fit(training_df)
    return model.transform(scoring_df).withColumn(
        "prediction", least("prediction", lit(max_label))
    )
