"""Apply a study design to staged claims to build the cohort and related tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.functions.dates import in_year_window
from claimloom.operators import codesets, comorbidity, funnel, outcomes
from claimloom.operators.events import (
    get_first_event_after_index,
    get_lookback_events,
    build_person_bloom_filter,
)
from claimloom.operators.staging import StagedClaims
from claimloom.sources.scratch import (
    BROADCASTABLE_BYTES,
    materialize,
    materialize_with_size,
)
from claimloom.sources.store import TableStore


class Study:
    """Builds each table of a study on first use.

    Cohort entries are materialized because nearly every other table joins claims to them. They are
    computed once, and their size determines whether to broadcast the members or prefilter the
    claims with a Bloom filter. With a ``store``, ``eligibility`` is saved there, so that cohort and
    attrition share one pass over the claims.
    """

    def __init__(
        self,
        staged: StagedClaims,
        design: StudyDesign = DEPRESSION_STUDY,
        store: TableStore | None = None,
    ):
        self.staged = staged
        self.design = design
        self.store = store

    @cached_property
    def entry_events(self) -> DataFrame:
        """Dated diagnoses of the entry condition for all beneficiaries."""
        return codesets.filter_diagnoses_by_prefix(
            self.staged.diagnoses, self.design.entry_prefixes
        )

    @cached_property
    def eligibility(self) -> DataFrame:
        """Beneficiary summary rows for the index year, with a flag for each criterion."""
        flags_df = funnel.build_eligibility_flags(
            self.staged.beneficiaries, self.entry_events, self.design
        )
        return self.store.save("eligibility", flags_df) if self.store else flags_df

    @cached_property
    def attrition(self) -> DataFrame:
        """Counts of rows remaining and excluded at each selection step."""
        return funnel.build_attrition_report(self.eligibility, self.design.criteria)

    @property
    def entries(self) -> DataFrame:
        """Beneficiary summary rows that meet all criteria, with their index date."""
        return self._written_entries[0]

    @cached_property
    def members(self) -> DataFrame:
        """Distinct cohort members, as ``bene_id`` and ``index_dt``."""
        entries_df, size_bytes = self._written_entries
        members_df = entries_df.select("bene_id", "index_dt").distinct()
        can_broadcast = size_bytes <= BROADCASTABLE_BYTES
        return (
            members_df.hint("broadcast")
            if can_broadcast
            else materialize(members_df, "members")
        )

    @cached_property
    def thinned(self) -> Callable[[DataFrame], DataFrame]:
        """A Bloom filter transform that drops most non-member rows before a join to the members.

        It is a no-op when the members are small enough to broadcast.
        """
        entries_df, size_bytes = self._written_entries
        if size_bytes <= BROADCASTABLE_BYTES:
            return lambda df: df
        return build_person_bloom_filter(entries_df, words=size_bytes // 64)

    @cached_property
    def member_claims(self) -> StagedClaims:
        """The staged tables, prefiltered with ``thinned``."""
        return StagedClaims(lambda name: self.thinned(self.staged.table(name)))

    @cached_property
    def baseline_diagnoses(self) -> DataFrame:
        """The members' diagnoses before the index date."""
        return get_lookback_events(
            self.members, self._recent_diagnoses, self.design.baseline_days
        )

    @cached_property
    def baseline_conditions(self) -> DataFrame:
        """The members' Charlson conditions before the index date."""
        code_set = codesets.condition_code_set(self.members.sparkSession)
        return comorbidity.baseline_conditions(
            self.members, self._recent_diagnoses, code_set, self.design.baseline_days
        )

    @cached_property
    def scores(self) -> DataFrame:
        """The Charlson score of each member who has a condition."""
        days = self.design.baseline_days
        return comorbidity.compute_baseline_scores(
            self.members, self._recent_diagnoses, days
        )

    @cached_property
    def admissions(self) -> DataFrame:
        """Each member's first admission during follow-up, if any."""
        year = self.design.index_year
        days = self.design.followup_days
        inpatient_df = self.member_claims.inpatient.filter(
            in_year_window("from_dt", year, days_after=days)
        )
        return get_first_event_after_index(self.members, inpatient_df, days)

    @cached_property
    def cohort(self) -> DataFrame:
        """The analysis table; duplicate beneficiary summary rows yield duplicate member rows."""
        return outcomes.expand_cohort(self.counted_cohort)

    @cached_property
    def counted_cohort(self) -> DataFrame:
        """The analysis table with duplicates counted in ``copies``, used for all summaries."""
        return self.cohort_scored_by(self.scores)

    def cohort_scored_by(self, scores_df: DataFrame) -> DataFrame:
        """Build ``counted_cohort`` with each member's ``charlson_index`` from ``scores_df``."""
        return outcomes.assemble_cohort(
            self.entries,
            scores_df,
            self.admissions,
            self.member_claims.beneficiaries,
            self.design.index_year,
            self.design.followup_days,
        )

    @cached_property
    def people(self) -> DataFrame:
        """The cohort with one row per member and deaths from every year."""
        return outcomes.build_person_level_cohort(
            self.entries,
            self.scores,
            self.admissions,
            self.staged.beneficiaries,
            self.design.followup_days,
        )

    def written(self, store: TableStore) -> Study:
        """Return a copy with ``eligibility`` saved to ``store`` and the cohort materialized.

        Concurrent jobs can share it without recomputing cohort selection or scores.
        """
        study = Study(self.staged, self.design, store)
        study.counted_cohort = materialize(study.counted_cohort, "counted-cohort")
        return study

    @cached_property
    def _written_entries(self) -> tuple[DataFrame, int]:
        return materialize_with_size(
            funnel.select_cohort_entries(self.eligibility), "entries"
        )

    @property
    def _recent_diagnoses(self) -> DataFrame:
        """Diagnoses within any possible baseline window, filtered with predicate pushdown."""
        year = self.design.index_year
        days = self.design.baseline_days
        return self.member_claims.diagnoses.filter(
            in_year_window("dx_dt", year, days_before=days)
        )


def build_cohort(
    staged: StagedClaims, design: StudyDesign = DEPRESSION_STUDY
) -> DataFrame:
    """Select a study's cohort and add comorbidity scores and outcomes."""
    return Study(staged, design).cohort
