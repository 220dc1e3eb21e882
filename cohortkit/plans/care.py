"""Care management jobs: nurse work lists and risk prediction for missed annual health assessments."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.dates import SENTINEL_DATE, Period, format_date
from cohortkit.functions.numeric import sum_money
from cohortkit.functions.rowwise import (
    case_when,
    flag,
    replace_values,
    row_count_present,
)
from cohortkit.functions.text import (
    safe_folder_name,
    is_present,
    slice_text,
    split_columns,
)
from cohortkit.operators.checks import check_table
from cohortkit.operators.joins import attach_features
from cohortkit.operators.models import regression_forest, materialize_training_table
from cohortkit.operators.ranking import deduplicate_by_key, row_number
from cohortkit.operators.reshape import melt
from cohortkit.operators.sampling import SEED, split_stratified
from cohortkit.operators.tuning import (
    CrossValidation,
    grid_candidates,
    negative_squared_error,
)
from cohortkit.plans.claims import (
    DENIED,
    VISIT_TITLE_PATTERNS,
    flag_lines_by_procedure_group,
    filter_paid_fills,
    filter_paid_lines,
)
from cohortkit.plans.extract import is_train
from cohortkit.plans.membership import get_latest_spans, with_clean_ids
from cohortkit.plans.periods import ASSESSMENT_PERIOD
from cohortkit.runtime import local_frame, materialize, run_concurrently
from cohortkit.sources.tables import Tables
from cohortkit.sources.workspace import Workspace

UNASSIGNED = "UnAssigned"
MISSING_DATE_VALUES = ("", SENTINEL_DATE)
LETTER_SLOTS = ("letter_1", "letter_2")
CALL_SLOTS = ("call_1", "call_2", "call_3")
ASSESSMENT_FEATURES = (
    "tenure_months",
    "visits",
    "plan_paid",
    "denied_claims",
    "lab_visits",
    "dental_visits",
    "fills",
    "letters",
    "calls",
    "had_initial",
    "had_latest",
)

# Random forest hyperparameter grids for a routine run and a full search.
DEFAULT_GRID = {
    "features_per_split": (1, "all"),
    "node_size": (3, 9),
    "row_share": (0.55, 0.85),
}
FULL_GRID = {
    "features_per_split": range(1, 16),
    "node_size": (3, 5, 7, 9),
    "row_share": (0.55, 0.65, 0.75, 0.85),
}


def deduplicate_roster(tables: Tables) -> DataFrame:
    """Deduplicate the care roster by person, keeping the row with the lowest ``row_no``."""
    return deduplicate_by_key(tables["care_roster"], "person_id", ["row_no"])


def care_gap_work_lists(
    spark: SparkSession, data_dir: str, *, top: int = 40, output: str | None = None
) -> DataFrame:
    """Rank members for outreach per contract and per owner within it, flagging each contract's top members.

    Null priority or urgency sorts first so that unscored members get reviewed. Writes ``work_lists``
    with one folder per contract, containing the full list, the top list and one list per owner.
    """
    sort_cols = ["high_priority", "urgency", "row_no"]
    last_contact = replace_values(
        format_date("last_contact"), {SENTINEL_DATE: ""}
    ).alias("last_contact")
    members_df = (
        deduplicate_roster(Tables(spark, data_dir))
        .dropna(subset=["contract"])
        .select("person_id", "contract", "manager", "owner", last_contact, *sort_cols)
        .fillna(UNASSIGNED, ["manager", "owner"])
    )
    ranked_df = row_number(
        members_df,
        [F.desc_nulls_first(name) for name in sort_cols],
        ["contract"],
        name="contract_rank",
    )
    is_top = F.col("contract_rank") <= top
    top_list_name = f"top_{top}"
    work_lists_df = row_number(
        ranked_df.drop(*sort_cols),
        ["contract_rank"],
        ["contract", "owner"],
        name="owner_rank",
    ).select(
        "person_id",
        "contract",
        "manager",
        "owner",
        "contract_rank",
        F.when(is_top, "Y").otherwise("N").alias(top_list_name),
        "owner_rank",
        "last_contact",
    )
    list_names = F.array(
        F.lit("full"),
        F.when(is_top, top_list_name),
        F.concat(F.lit("owner_"), safe_folder_name("owner")),
    )
    export_df = work_lists_df.select(
        "*",
        safe_folder_name("contract").alias("contract_folder"),
        F.explode(F.array_compact(list_names)).alias("list"),
    )
    unassigned_df = work_lists_df.groupBy("contract").agg(
        F.count("*").alias("members"),
        *(
            F.count_if(F.col(role) == UNASSIGNED).alias(f"without_{role}")
            for role in ("manager", "owner")
        ),
    )
    workspace = Workspace(spark, output)
    run_concurrently(
        spark,
        lambda: workspace.export(
            "work_lists",
            export_df,
            by=["contract_folder", "list"],
            order=["contract_rank"],
        ),
        lambda: workspace.report(unassigned_members=unassigned_df),
    )
    return work_lists_df


def reminder_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reminder counts, members contacted and completion rates for letters and calls.

    A member with multiple reminders of one kind in a month counts once in the completion rate.
    """
    roster_df = deduplicate_roster(Tables(spark, data_dir))
    long_df = melt(
        roster_df,
        [*LETTER_SLOTS, *CALL_SLOTS],
        ["person_id", "completed"],
        dtype="string",
        name="slot",
    )
    reminders_df = long_df.where(is_present("value", MISSING_DATE_VALUES)).select(
        *split_columns("slot", "_", ["kind"]),
        *split_columns("value", "-", ["year", "month"]),
        "person_id",
        "completed",
    )
    parsed_df = reminders_df.withColumns(
        {part: F.col(part).try_cast("int") for part in ("year", "month")}
    )
    return (
        parsed_df.groupBy(*parsed_df.columns)
        .count()
        .groupBy("kind", "year", "month")
        .agg(
            F.sum("count").alias("reminders"),
            F.count("*").alias("members"),
            F.avg("completed").alias("completion_rate"),
        )
    )


def assessment_feature_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = ASSESSMENT_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Build the training table for the ``missed`` label from a year of care, reminders and prior assessments.

    ``had_latest`` is -1 for members who enrolled too late to be due an assessment. Exports ``assessment_mart``
    as CSV after validating that it has one row per person and no null features.
    """
    tables = Tables(spark, data_dir)
    roster_df = deduplicate_roster(tables).withColumn(
        "member_id", slice_text("member_ref", 0, -2)
    )
    was_due = is_present("enrolled_on", MISSING_DATE_VALUES) & (
        F.col("enrolled_on") < str(period.last.year + 1)
    )
    persons_df = roster_df.where(is_present("member_id")).select(
        "person_id",
        "member_id",
        row_count_present(LETTER_SLOTS, MISSING_DATE_VALUES).alias("letters"),
        row_count_present(CALL_SLOTS, MISSING_DATE_VALUES).alias("calls"),
        flag(is_present("initial_done", MISSING_DATE_VALUES)).alias("had_initial"),
        case_when(
            [(is_present("latest_done", MISSING_DATE_VALUES), 1), (was_due, 0)], -1
        ).alias("had_latest"),
        (1 - F.col("completed")).alias("missed"),
    )
    features_df = attach_features(
        persons_df,
        _build_care_history_features(tables, period),
        "member_id",
        fill={"tenure_months": None},
    )
    mart_df = materialize(
        features_df.dropna(subset=["tenure_months"]).select(
            "person_id", "member_id", *ASSESSMENT_FEATURES, "missed"
        )
    )
    check_table(mart_df, key="person_id", not_null=ASSESSMENT_FEATURES)
    Workspace(spark, output).export("assessment_mart", mart_df)
    return mart_df


def assessment_forest_model(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: Mapping[str, Sequence[Any]] = DEFAULT_GRID,
    trees: int = 500,
    trial_trees: int = 50,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Tune and save a random forest regressor, then score each person's ``risk`` of missing the assessment.

    Each grid candidate is fitted with ``trial_trees`` on 80% of the training set and evaluated on the rest. The best
    is refitted with ``trees`` on the full training set and saved as ``assessment_model``. Reports each candidate's
    validation error and each fitted model's size.
    """
    workspace = Workspace(spark, output)
    mart_df = assessment_feature_mart(spark, data_dir, output=workspace.root).where(
        F.col("missed").isin(0, 1)
    )
    labelled_df = materialize_training_table(
        mart_df, "person_id", [*ASSESSMENT_FEATURES, "missed"]
    )
    labelled_df = labelled_df.withColumn(
        "split",
        split_stratified(
            labelled_df, "missed", 0.2, "person_id", seed, rounding=math.floor
        ),
    )
    train_df = labelled_df.where(is_train())
    cv = CrossValidation(
        train_df, "person_id", ASSESSMENT_FEATURES, "missed", held_out=1, seed=seed
    )
    trial_forest = partial(regression_forest, trees=min(trial_trees, trees))
    search = cv.search(
        trial_forest,
        grid_candidates(grid),
        negative_squared_error,
        refit={"trees": trees},
    )
    trial_errors = [
        (*map(str, trial.settings.values()), -trial.mean, trial is search.best)
        for trial in search.trials
    ]
    schema = ", ".join(
        [*(f"{name} string" for name in grid), "squared_error double", "best boolean"]
    )
    workspace.report(
        forest_settings=local_frame(spark, trial_errors, schema),
        model_sizes=cv.model_sizes(),
    )
    workspace.publish("assessment_model", search.model.save)
    return search.model.score(labelled_df, "risk").select(
        "person_id", "missed", "split", "risk"
    )


def _build_care_history_features(
    tables: Tables, period: Period
) -> dict[str, DataFrame]:
    """Build feature tables with one row per member ID: tenure, plus the period's visits, spend, denials and fills."""
    lines_df = filter_paid_lines(tables["claim_lines"], period).select(
        "line_id", "member_id", "service_date", "procedure_code", "paid"
    )
    visits_df = (
        flag_lines_by_procedure_group(lines_df.distinct(), tables["code_lists"])
        .groupBy("member_id")
        .agg(
            period.count_days("service_date").alias("visits"),
            *(
                period.count_days("service_date", name).alias(name)
                for name in VISIT_TITLE_PATTERNS
            ),
            sum_money("paid").alias("plan_paid"),
        )
    )
    denied_df = tables["claim_lines"].where(
        (F.col("status") == DENIED) & period.contains("service_date")
    )
    fills_df = filter_paid_fills(tables["pharmacy_fills"], period)
    return {
        "tenure": get_latest_spans(
            with_clean_ids(tables["enrollment"]), "member_id"
        ).select("member_id", "tenure_months"),
        "visits": visits_df,
        "denials": denied_df.groupBy("member_id").agg(
            F.count_distinct("claim_id").alias("denied_claims")
        ),
        "fills": fills_df.groupBy("member_id").agg(
            F.count_distinct("fill_id").alias("fills")
        ),
    }
