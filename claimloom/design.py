"""Parameters for a new-diagnosis cohort study and its treatment comparison."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from claimloom.functions.codes import DEPRESSION_PREFIXES

# Staged columns holding the months of hospital (A), medical (B) and drug (D) coverage.
COVERAGE_COLUMNS = {"A": "part_a_months", "B": "part_b_months", "D": "part_d_months"}


@dataclass(frozen=True)
class StudyDesign:
    """Inclusion criteria and observation windows for a cohort study.

    The defaults describe older adults newly diagnosed with depression in 2009. Windows are measured
    in days and exclude the index date.

    Attributes:
        index_year: a person's first entry diagnosis in this year sets their index date.
        min_age: minimum age on 1 January of the index year, in years of 365.25 days.
        entry_label: label for the entry diagnosis in the attrition report.
        entry_prefixes: diagnosis-code prefixes that define the entry diagnosis.
        prior_years: years of continuous enrollment required before the index year.
        coverage_parts: coverage parts required for all twelve months of each enrollment year.
        washout_days: days before the index date that must be free of the entry diagnosis.
        baseline_days: days before the index date in which covariates are measured.
        followup_days: days after the index date in which outcomes are counted.
        death_source: ``index_year`` uses only the index year's summary row, so it misses deaths
            recorded the following year; ``any_year`` uses the earliest death date on any row.
        drug_class: the treatment studied in drug-exposure analyses.
        grace_days: a member with a fill up to this many days after the index date counts as treated.
    """

    index_year: int = 2009
    min_age: int = 65
    entry_label: str = "Depression"
    entry_prefixes: tuple[str, ...] = DEPRESSION_PREFIXES
    prior_years: int = 1
    coverage_parts: tuple[str, ...] = ("A", "B", "D")
    washout_days: int = 365
    baseline_days: int = 365
    followup_days: int = 365
    death_source: Literal["index_year", "any_year"] = "index_year"
    drug_class: str = "antidepressant"
    grace_days: int = 30

    def __post_init__(self) -> None:
        if not self.coverage_parts or not set(self.coverage_parts) <= set(
            COVERAGE_COLUMNS
        ):
            raise ValueError(
                f"coverage_parts must be some of A, B and D: {self.coverage_parts}"
            )
        if self.death_source not in ("index_year", "any_year"):
            raise ValueError(f"unknown death_source: {self.death_source}")
        for name in (
            "prior_years",
            "washout_days",
            "baseline_days",
            "followup_days",
            "grace_days",
        ):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def enrollment_years(self) -> tuple[int, ...]:
        """The years in which a member must be continuously enrolled."""
        return tuple(range(self.index_year - self.prior_years, self.index_year + 1))

    @property
    def criteria(self) -> tuple[str, ...]:
        """The labels of the seven cohort selection steps."""
        year = self.index_year
        year_range = (
            f"{year - self.prior_years}-{year}" if self.prior_years else str(year)
        )
        return (
            f"Beneficiaries with a {year} record",
            f"Aged {self.min_age} or older on Jan 1, {year}",
            f"Continuous Part {_format_list(self.coverage_parts)} coverage in {year_range}",
            f"Fee-for-service only (no HMO months) in {year_range}",
            f"{self.entry_label} diagnosis in {year} (index date = first)",
            f"New diagnosis: none in the prior {self.washout_days} days",
            "Alive on the index date",
        )


def _format_list(items: tuple[str, ...]) -> str:
    if len(items) <= 2:
        return " and ".join(items)
    return f"{', '.join(items[:-1])}, and {items[-1]}"


DEPRESSION_STUDY = StudyDesign()
