"""Attribution of changes in the number of employees on the new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when, zeroifnull

from spokewise.functions.dates import trunc_to_week
from spokewise.functions.labels import first_matching_label
from spokewise.functions.measures import row_count
from spokewise.functions.predicates import (
    has_employees,
    holds,
    is_delete,
    is_on_new_version,
    is_running,
)
from spokewise.operators.windows import build_window
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.sources.tables import Source, Tables


def coverage_movements(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Break down the weekly change in covered employees by type of contract change.

    Employees are covered if their contract is running and on the new version. `movement` is the
    first match among `signed`, `deleted`, `converted`, `reverted`, `started`, `ended` and
    `recounted`. Summing `employees` over all rows gives the net change from the whole feed.
    """
    tables = Tables(spark, source)
    feed = tables["contract_feed"]
    is_new = holds(is_on_new_version(rules))
    is_active = holds(is_running(rules))
    covered = when(
        is_new & is_active & has_employees(), col("employee_count").cast("bigint")
    )
    state = struct(
        is_new.alias("is_new"), is_active.alias("runs"), covered.alias("covered")
    )

    changes = feed.select(
        "id", "changed_at", "change_id", when(~is_delete(), state).alias("after")
    ).distinct()
    initial_states = tables["contract"].select("id", state.alias("after"))
    states = changes.unionByName(initial_states, allowMissingColumns=True)

    before, after = col("before"), col("after")
    movement_conditions = {
        "signed": before.isNull(),
        "deleted": after.isNull(),
        "converted": after["is_new"] & ~before["is_new"],
        "reverted": before["is_new"] & ~after["is_new"],
        "started": after["runs"] & ~before["runs"],
        "ended": before["runs"] & ~after["runs"],
    }
    covered_delta = zeroifnull(after["covered"]) - zeroifnull(before["covered"])
    return (
        build_window(states, ["id"], ["changed_at", "change_id"], like=feed)
        .with_previous("after", "before")
        .rows()
        .where(isnotnull("change_id") & (covered_delta != 0))
        .groupBy(
            trunc_to_week("changed_at").alias("week_start"),
            first_matching_label(movement_conditions, otherwise="recounted").alias(
                "movement"
            ),
        )
        .agg(row_count().alias("changes"), F.sum(covered_delta).alias("employees"))
    )
