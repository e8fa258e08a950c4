"""Bootstrap confidence intervals for ratios of sums."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from claimloom.functions.dates import DAYS_PER_YEAR
from claimloom.functions.rows import explode_records


class Ratio(NamedTuple):
    """``scale`` times the ratio of the sums of two integer SQL expressions."""

    numerator: str
    denominator: str = "1"
    scale: float = 1.0


OUTCOME_RATIOS = {
    "admission_rate": Ratio("outcome = 'admitted'", "days_followed", DAYS_PER_YEAR),
    "admitted_share": Ratio("outcome = 'admitted'"),
    "mean_charlson": Ratio("charlson_index"),
}


def bootstrap_intervals(
    people: DataFrame,
    ratios: Mapping[str, Ratio] = OUTCOME_RATIOS,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute each ratio's ``estimate``, bootstrap standard error and 95% percentile interval."""
    exprs = [
        "1",
        *[sql for r in ratios.values() for sql in (r.numerator, r.denominator)],
    ]
    aliases = {sql: f"v{n}" for n, sql in enumerate(dict.fromkeys(exprs))}
    values = people.selectExpr(
        *[f"bigint({sql}) as {name}" for sql, name in aliases.items()]
    )
    totals = resampled_totals(values, n_resamples, seed)

    def build_summary(name: str, ratio: Ratio) -> dict:
        value = f"try_divide({ratio.scale}D * {aliases[ratio.numerator]}, {aliases[ratio.denominator]})"
        resampled = f"if(resample > 0, {value}, null)"
        return {
            "statistic": name,
            "n_people": expr(
                f"coalesce(max(if(resample = 0, {aliases['1']}, null)), 0)"
            ),
            "estimate": expr(f"max(if(resample = 0, {value}, null))"),
            "std_error": expr(f"stddev_samp({resampled})"),
            "ci_low": expr(f"percentile({resampled}, 0.025D)"),
            "ci_high": expr(f"percentile({resampled}, 0.975D)"),
        }

    # Aggregate the resamples in a fixed order so floating-point results are deterministic.
    sorted_totals = totals.repartition(1).sortWithinPartitions("resample")
    return sorted_totals.select(
        explode_records(build_summary(name, ratio) for name, ratio in ratios.items())
    )


def resampled_totals(values: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Sum integer columns for each Poisson bootstrap ``resample``; resample 0 is the original data.

    Each row gets a Poisson(1) weight per resample, which needs no coordination between tasks. A sum
    of Poisson variables is also Poisson, so identical rows are grouped and sampled together. The
    RNG is seeded by the row's values, so results are deterministic across retries and partitionings.
    """
    columns = values.columns

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_resamples + 1, len(columns)), dtype=np.int64)
        for batch in batches:
            for group in np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ):
                row, count = group[:-1], group[-1]
                rng = np.random.default_rng([seed, *row.astype(np.uint64).tolist()])
                totals += np.outer(
                    np.append(count, rng.poisson(count, n_resamples)), row
                )
        yield pa.record_batch(
            [np.arange(n_resamples + 1), *totals.T], ["resample", *columns]
        )

    schema = ", ".join(f"{name} long" for name in ("resample", *columns))
    return (
        values.groupBy(*columns)
        .count()
        .mapInArrow(resample_partition, schema)
        .groupBy("resample")
        .agg(*[F.sum(name).alias(name) for name in columns])
    )
