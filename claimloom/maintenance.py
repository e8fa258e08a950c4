"""Incremental updates to a stored study when beneficiaries' claims change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators.funnel import build_attrition_report
from claimloom.operators.skew import join_lookup
from claimloom.operators.staging import StagedClaims
from claimloom.session import run_concurrently
from claimloom.sources.files import read_text, write_text
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore
from claimloom.sources.upserts import UpsertTable
from claimloom.study import Study


class MaintainedStudy:
    """A study's stored cohort and attrition tables, updated incrementally per beneficiary.

    Each beneficiary's eligibility and score depend only on their own claims. A refresh therefore
    reruns the study for the affected beneficiaries and replaces their rows, which is equivalent to
    a full rebuild. Refreshes are idempotent, so an interrupted one can be retried.
    """

    def __init__(
        self,
        store: TableStore,
        staged: StagedClaims,
        design: StudyDesign = DEPRESSION_STUDY,
    ):
        """Open the stored study, or build it from ``staged`` if it does not exist."""
        self.store = store
        self.design = design
        self._selection = self._table(
            "current_selection", "bene_id string, first_failed_step int"
        )
        self._cohort = self._table(
            "current_cohort",
            "bene_id string, index_dt date, sex string, race_cd string, age_at_index int,"
            f" charlson_index bigint, cms_depression_flag_{design.index_year} boolean,"
            " hospitalized_1y boolean, died_1y boolean, days_followed bigint",
        )
        self._pin_design()
        if 0 in (self._selection.next_version(), self._cohort.next_version()):
            self._update(staged, people=None)

    def cohort(self) -> DataFrame:
        """Return a snapshot of the current cohort, unaffected by later refreshes."""
        return self._cohort.read()

    def attrition(self) -> DataFrame:
        """Return the stored attrition counts."""
        return self.store.load("current_attrition")

    def refresh(self, staged: StagedClaims, people: DataFrame) -> None:
        """Recompute eligibility and scores for ``people`` from the current claims."""
        people = materialize(people, "refreshed-people")
        affected_claims = StagedClaims(
            lambda name: join_lookup(staged.table(name), people, "bene_id", "left_semi")
        )
        self._update(affected_claims, people)

    def _update(self, staged: StagedClaims, people: DataFrame | None) -> None:
        study = Study(staged, self.design, TableStore(self.store.spark))
        eligibility = study.eligibility

        def update_attrition() -> None:
            self._selection.upsert(eligibility, withdraw=people)
            counts = build_attrition_report(
                self._selection.read(), self.design.criteria
            )
            self.store.save("current_attrition", counts)

        run_concurrently(
            self.store.spark,
            lambda: self._cohort.upsert(study.cohort, withdraw=people),
            update_attrition,
        )

    def _pin_design(self) -> None:
        """Refreshing some people under another design would silently mix two studies."""
        design_path = self.store.path("current_cohort.design")
        stored_design = read_text(self.store.spark, design_path)
        if stored_design not in ("", repr(self.design)):
            raise ValueError(
                f"{self.store.root} holds a study of another design: {stored_design}"
            )
        write_text(self.store.spark, design_path, repr(self.design))

    def _table(self, name: str, schema: str) -> UpsertTable:
        path = self.store.path(name)
        return UpsertTable(
            self.store.spark, path, StructType.fromDDL(schema), ["bene_id"]
        )


def cohort_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``change`` type and old and new index dates and scores for both cohorts' members."""

    def select_with_prefix(cohort: DataFrame, prefix: str) -> DataFrame:
        columns = [
            f"index_dt as {prefix}_index_dt",
            f"charlson_index as {prefix}_charlson",
        ]
        return cohort.selectExpr("bene_id", *columns).distinct()

    change_expr = (
        "case when old_index_dt is null then 'added' when new_index_dt is null then 'removed'"
        " when old_index_dt != new_index_dt then 'index_moved'"
        " when old_charlson != new_charlson then 'score_changed' else 'unchanged' end as change"
    )
    joined = select_with_prefix(old, "old").join(
        select_with_prefix(new, "new"), "bene_id", "full"
    )
    return joined.selectExpr(
        "bene_id",
        change_expr,
        "old_index_dt",
        "new_index_dt",
        "old_charlson",
        "new_charlson",
    )
