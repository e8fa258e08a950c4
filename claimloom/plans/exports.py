"""Jobs that export data for downstream tools and external analysts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from claimloom.design import DEPRESSION_STUDY, StudyDesign
from claimloom.operators import linked_model, release
from claimloom.plans.inputs import open_staged, open_study, open_table
from claimloom.sources.frames import union_by_name
from claimloom.sources.scratch import materialize
from claimloom.sources.store import TableStore

_LOG = logging.getLogger(__name__)

SECRET_SETTING = "spark.claimloom.release.secret"
TRIAL_SECRET = "trial run, not for release"


def export_common_data_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write linked person, period, visit, condition and drug tables, and count rows per person."""
    tables = linked_model.store_linked_model(
        open_staged(spark, data_dir),
        open_table(spark, data_dir, "drug_products"),
        TableStore(spark, out_dir),
    )
    if violations := linked_model.find_integrity_violations(tables):
        raise ValueError(
            f"the exported tables are inconsistent: {'; '.join(violations)}"
        )
    return linked_model.count_records_per_person(tables)


def release_cohort_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    design: StudyDesign = DEPRESSION_STUDY,
    min_group: int = 11,
) -> DataFrame:
    """Export the de-identified cohort and diagnoses for external use, and return the crosswalk.

    Only the ``release`` folder may be shared; ``restricted/crosswalk`` allows re-identification.
    Pseudonyms and date shifts derive from the session setting ``spark.claimloom.release.secret``.
    If it is unset, a public trial secret is used, which provides no privacy protection.
    """
    secret = spark.conf.get(SECRET_SETTING, TRIAL_SECRET)
    if secret == TRIAL_SECRET:
        _LOG.warning("%s is not set; do not hand out this extract", SECRET_SETTING)
    store = TableStore(spark, out_dir)
    study = open_study(spark, data_dir, design)
    people = materialize(study.people, "people")
    claims = study.member_claims
    members = release.generalize_quasi_identifiers(
        people, claims.beneficiaries, design.index_year, min_group
    )
    members = materialize(members, "generalized")
    pseudonymized_df = release.pseudonymize(
        members.filter(f"level < {release.SUPPRESSED_LEVEL}"), secret
    )
    pseudonymized_df = materialize(pseudonymized_df, "disguised")

    member_extract = release.build_member_extract(pseudonymized_df)
    if not release.find_k_anonymity_violations(member_extract, min_group).isEmpty():
        raise ValueError(f"a released group would have fewer than {min_group} people")
    tables = {
        "release/members": member_extract,
        "release/diagnoses": release.build_diagnosis_extract(
            pseudonymized_df, claims.diagnoses
        ),
    }
    # Repartition and sort by the released columns so that row order cannot leak the real IDs.
    stored_members, stored_diagnoses = store.save_all(
        {
            name: df.repartition(*df.columns).sortWithinPartitions(*df.columns)
            for name, df in tables.items()
        }
    ).values()

    released_df = (
        pseudonymized_df.select("bene_id", "pseudonym", "shift_days")
        .join(stored_members, "pseudonym")
        .join(stored_diagnoses.groupBy("pseudonym").count(), "pseudonym", "left")
        .selectExpr(
            "bene_id",
            "level",
            *release.QUASI_IDENTIFIERS,
            "pseudonym",
            "shift_days",
            "index_dt as released_index_dt",
            "coalesce(count, 0) as n_diagnoses",
        )
    )
    suppressed_df = members.filter(f"level = {release.SUPPRESSED_LEVEL}").select(
        "bene_id", "level"
    )
    return store.save(
        "restricted/crosswalk", union_by_name([released_df, suppressed_df])
    )
