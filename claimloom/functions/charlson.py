"""The Charlson comorbidity index, with condition sets encoded as bitmasks.

A condition set is an integer with one bit per condition. Sets are combined with ``bit_or``, which
Spark partially aggregates in constant space regardless of how many diagnoses a person has.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr


class Condition(NamedTuple):
    """A weighted condition; ``codes`` lists prefixes and inclusive ranges of prefixes."""

    name: str
    weight: int
    codes: str

    @property
    def prefixes(self) -> Iterator[str]:
        """All prefixes in ``codes``, with ranges expanded."""
        for entry in self.codes.split():
            prefix, _, last_prefix = entry.partition("-")
            yield prefix
            while prefix < last_prefix:
                prefix = f"{int(prefix) + 1:0{len(prefix)}}"
                yield prefix


# The ICD-9-CM coding of Quan et al. (2005), without decimal points, and Charlson's original weights.
CONDITIONS = (
    Condition("myocardial_infarction", 1, "410 412"),
    Condition(
        "congestive_heart_failure",
        1,
        "39891 40201 40211 40291 40401 40403 40411 40413 40491 40493 4254-4259 428",
    ),
    Condition(
        "peripheral_vascular", 1, "0930 4373 440 441 4431-4439 4471 5571 5579 V434"
    ),
    Condition("cerebrovascular", 1, "36234 430-438"),
    Condition("dementia", 1, "290 2941 3312"),
    Condition("chronic_pulmonary", 1, "4168 4169 490-505 5064 5081 5088"),
    Condition("rheumatic", 1, "4465 7100-7104 7140-7142 7148 725"),
    Condition("peptic_ulcer", 1, "531-534"),
    Condition(
        "mild_liver",
        1,
        "07022 07023 07032 07033 07044 07054 0706 0709 570 571 5733 5734 5738 5739 V427",
    ),
    Condition("diabetes_uncomplicated", 1, "2500-2503 2508 2509"),
    Condition("diabetes_complicated", 2, "2504-2507"),
    Condition("hemiplegia_paraplegia", 2, "3341 342 343 3440-3446 3449"),
    Condition(
        "renal",
        2,
        "40301 40311 40391 40402 40403 40412 40413 40492 40493 582 5830-5837 585 586 5880"
        " V420 V451 V56",
    ),
    Condition("malignancy", 2, "140-172 174-194 1950-1958 200-208 2386"),
    Condition("severe_liver", 3, "4560-4562 5722-5728"),
    Condition("metastatic_tumor", 6, "196-199"),
    Condition("hiv_aids", 6, "042-044"),
)

# Maps each milder condition to the severe form that supersedes it in the score.
SEVERE_FORMS = {
    "mild_liver": "severe_liver",
    "diabetes_uncomplicated": "diabetes_complicated",
    "malignancy": "metastatic_tumor",
}

# Score bands for reporting, with inclusive bounds; None means unbounded.
SCORE_BANDS = {"0": (0, 0), "1-2": (1, 2), "3+": (3, None)}

CONDITION_NAMES = tuple(condition.name for condition in CONDITIONS)

# Depression is not scored, but is assigned a bit so that it can be tracked in the same pass.
DEPRESSION = "depression"
CONDITION_BITS = {
    name: 1 << position for position, name in enumerate((*CONDITION_NAMES, DEPRESSION))
}


def has_any_condition(mask: str, *names: str) -> Column:
    """Check whether a bitmask contains any of the named conditions; false for a null mask."""
    return expr(
        f"coalesce({mask}, 0) & {sum(CONDITION_BITS[name] for name in names)} != 0"
    )


def charlson_score(mask: str) -> Column:
    """Sum the weights of a bitmask's conditions, with severe forms superseding milder ones."""
    return _sum_scored_conditions(mask, {c.name: c.weight for c in CONDITIONS})


def count_scored_conditions(mask: str) -> Column:
    """Count the conditions that contribute to ``charlson_score``."""
    return _sum_scored_conditions(mask, dict.fromkeys(CONDITION_NAMES, 1))


def score_band(score: str) -> Column:
    """Return the reporting band label for a score."""
    bands_desc = reversed(SCORE_BANDS.items())
    cases = " ".join(
        f"when {score} >= {low} then '{label}'" for label, (low, _) in bands_desc
    )
    return expr(f"case {cases} end")


def _sum_scored_conditions(mask: str, weights: dict[str, int]) -> Column:
    terms = []
    for name, weight in weights.items():
        hierarchy_mask = (
            CONDITION_BITS[name] | CONDITION_BITS[SEVERE_FORMS.get(name, name)]
        )
        terms.append(
            f"if({mask} & {hierarchy_mask} = {CONDITION_BITS[name]}, {weight}L, 0L)"
        )
    return expr(" + ".join(terms))
