"""Facility metrics: observed-to-expected readmission ratios and continuity of care.

``claims`` are staged claims with ``prvdr_num``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr, try_divide, year

from claimloom.functions.charlson import score_band
from claimloom.functions.confidence import poisson_confidence_interval
from claimloom.operators.comorbidity import compute_scores_as_of
from claimloom.operators.episodes import classify_stay_outcomes
from claimloom.sources.schemas import DATA_END
from claimloom.sources.scratch import materialize


def compute_readmission_ratios(
    claims: DataFrame,
    diagnoses: DataFrame,
    deaths: DataFrame,
    window_days: int = 30,
    data_end: date = DATA_END,
) -> DataFrame:
    """Compute each hospital's observed-to-expected readmission ratio (30-day by default).

    A stay is attributed to the hospital on its discharge claim, with ties going to the smallest id.
    Stays that end in death are excluded, as are those that end too late for ``window_days`` days of
    follow-up, even if a readmission is observed. To adjust for case mix, ``expected`` applies the
    all-hospital rate in each comorbidity band to the hospital's own stays, so hospitals are not
    penalized for treating sicker patients.
    """
    by_discharge = claims.filter("from_dt is not null").groupBy(
        "bene_id", expr("greatest(from_dt, thru_dt) as end_dt")
    )
    scores = compute_scores_as_of(claims, diagnoses).withColumnRenamed(
        "from_dt", "start_dt"
    )
    band_counts = (
        classify_stay_outcomes(claims, deaths, window_days, data_end)
        .filter(
            f"status != 'died_by_discharge' and end_dt + {window_days} <= date'{data_end}'"
        )
        .join(scores, ["bene_id", "start_dt"])
        .join(
            by_discharge.agg(F.min("prvdr_num").alias("prvdr_num")),
            ["bene_id", "end_dt"],
        )
        .filter("prvdr_num is not null")
        .groupBy("prvdr_num", score_band("charlson_index").alias("band"))
        .agg(
            expr("count(*) as n_stays"),
            expr("count_if(status = 'readmitted') as n_readmitted"),
        )
    )
    band_counts = materialize(band_counts, "hospital-bands")
    band_rates = band_counts.groupBy("band").agg(
        expr("sum(n_readmitted) / sum(n_stays) as rate")
    )
    low, high = poisson_confidence_interval("n_readmitted")
    return (
        band_counts.join(broadcast(band_rates), "band")
        .groupBy("prvdr_num")
        .agg(
            expr("sum(n_stays) as n_stays"),
            expr("sum(n_readmitted) as n_readmitted"),
            expr("sum(n_stays * rate) as expected"),
        )
        .withColumns(
            {
                "ratio": try_divide("n_readmitted", "expected"),
                "ci_low": try_divide(low, "expected"),
                "ci_high": try_divide(high, "expected"),
            }
        )
    )


def continuity_of_care(claims: DataFrame) -> DataFrame:
    """Compute continuity-of-care metrics for each person and year.

    A visit is a distinct day and facility. ``usual_share`` is the share of visits to the most
    visited facility. ``continuity`` is the Bice-Boxerman (1977) index: the probability that two
    visits were to the same facility, or null for a single visit.
    """
    return (
        claims.select("bene_id", "from_dt", "prvdr_num")
        .dropna()
        .groupBy("bene_id", year("from_dt").alias("year"), "prvdr_num")
        .agg(count_distinct("from_dt").alias("n"))
        .groupBy("bene_id", "year")
        .agg(
            expr("sum(n) as n_visits"),
            expr("count(*) as n_facilities"),
            expr("max(n) / sum(n) as usual_share"),
            expr("try_divide(sum(n * (n - 1)), sum(n) * (sum(n) - 1D)) as continuity"),
        )
    )
