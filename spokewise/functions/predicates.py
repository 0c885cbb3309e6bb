"""Shared predicates that define the counting rules over lease and contract columns.

They follow SQL three-valued logic: a null input yields null, which a filter treats as false.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, equal_null, last_day, lit

from spokewise.functions.dates import to_day, start_of_day
from spokewise.rules import Rules


def holds(condition: Column) -> Column:
    """Treat a null `condition` as false so that it can be safely stored or negated."""
    return condition.eqNullSafe(True)


def is_distinct_from(left_col: str, right_col: str) -> Column:
    """Compare two columns for null-safe inequality, like SQL `IS DISTINCT FROM`."""
    return ~equal_null(left_col, right_col)


def is_live(rules: Rules) -> Column:
    return col("state").isin(*rules.live_states)


def is_ordinary() -> Column:
    """Match leases that are original bookings rather than continuations of a changed lease."""
    return col("change_type_id").isNull()


def is_countable(rules: Rules) -> Column:
    """Match leases that pass the counting rules that need no contract columns."""
    return is_live(rules) & is_ordinary()


def has_start() -> Column:
    return col("start_date").isNotNull()


def starts_in(months: Sequence[date | None]) -> Column:
    """Match leases starting in `months` (first-of-month dates); None matches a null start date.

    Uses date ranges so that the predicate can be pushed down to the Parquet scan.
    """
    start = col("start_date")
    conditions = [
        start.isNull() if month is None else start.between(month, last_day(lit(month)))
        for month in months
    ]
    return reduce(or_, conditions, lit(False))


def starts_after_cutover(rules: Rules) -> Column:
    return col("start_date") > rules.cutover


def is_on_new_version(rules: Rules) -> Column:
    return col("service_version") == rules.new_version


def is_on_legacy_version(rules: Rules) -> Column:
    return col("service_version") == rules.legacy_version


def is_on_known_version(rules: Rules) -> Column:
    return col("service_version").isin(*rules.versions)


def is_running(rules: Rules) -> Column:
    return col("state_id").isin(*rules.running_state_ids)


def is_existing(rules: Rules) -> Column:
    """Match contracts signed before the cutover, which require conversion."""
    return col("sign_date") < rules.cutover


def has_employees() -> Column:
    return col("employee_count") > 0


def has_opted_out(rules: Rules) -> Column:
    return col("consent_option") == rules.opt_out


def is_free_choice() -> Column:
    """Match rows where the employer is known to let employees choose the package ("foc")."""
    return ~col("is_mandatory")


def switch_day(rules: Rules) -> Column:
    """Return the date from which a contract's leases count: consent date, or cutover if null."""
    return coalesce("consent_date", lit(rules.cutover))


def service_start() -> Column:
    """Return the start date of a contract's service terms: consent date, or sign date if null."""
    return coalesce("consent_date", "sign_date")


def created_after(date_col: Column | str) -> Column:
    """Match leases created strictly after 00:00 on `date_col`, including later that same day."""
    return col("create_date") > start_of_day(date_col)


def is_since_consent(rules: Rules) -> Column:
    return created_after(switch_day(rules))


def days_since_service_start() -> Column:
    return datediff(to_day("create_date"), service_start())


def is_not_on_service_start_day() -> Column:
    """Exclude leases created on the service start date, when either set of terms may apply."""
    return to_day("create_date") != service_start()


def is_delete() -> Column:
    """Match change feed rows that delete their ID. All other operations carry the full new row."""
    return col("op") == "delete"


def is_insert() -> Column:
    return col("op") == "insert"
