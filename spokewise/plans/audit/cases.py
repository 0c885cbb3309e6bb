"""Case history of legacy packages on new-version contracts, including each case's outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, struct, when

from spokewise.functions.labels import first_matching_label
from spokewise.functions.packages import has_legacy_package
from spokewise.functions.predicates import (
    is_distinct_from,
    holds,
    is_countable,
    is_delete,
    is_not_on_service_start_day,
    is_on_legacy_version,
    is_on_new_version,
    is_since_consent,
)
from spokewise.operators.changes import get_latest_changes
from spokewise.operators.joins import (
    join_skewed,
    select_keys_with_marker,
    bloom_prefilter,
)
from spokewise.operators.windows import RunningAggregate, build_window
from spokewise.rules import DEFAULT_RULES, Rules
from spokewise.session import run_concurrently
from spokewise.sources.scratch import materialize
from spokewise.sources.store import TableStore
from spokewise.sources.tables import Source, Tables

CASES_TABLE = "legacy_package_cases"


def legacy_package_cases(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each continuous period when a lease had a legacy package on a new-version contract.

    Applies the `legacy_package_on_new_contract` rule across the full history of both feeds.
    `opened_at` is null for cases that predate the feeds. `outcome` is `open` or the reason the case
    closed: the lease was `deleted` or `rebooked`, the contract `reverted`, or some `other` reason.

    Both histories are first collapsed into periods in which the relevant columns are unchanged, so
    frequent employee count updates on a large contract do not cause a join fan-out.
    """
    tables = Tables(spark, source)
    leases, contracts = run_concurrently(
        spark,
        lambda: materialize(_lease_periods(tables, rules)),
        lambda: materialize(_contract_periods(tables, rules)),
    )
    timelines = _build_status_timelines(leases, contracts, rules)
    is_open = col("status") == "open"
    cases = (
        build_window(
            timelines,
            ["lease_id"],
            ["since"],
            like=leases.select("id").toDF("lease_id"),
        )
        .with_previous(is_open, "was_open")
        .where(is_open != holds(col("was_open")))
        .with_running(RunningAggregate("case_no", F.sum, is_open.cast("int")))
        .with_next(struct("since", "status"), "closing")
        .where(is_open)
    )
    return cases.rows().select(
        "lease_id",
        col("case_no").cast("int"),
        "contract_id",
        col("since").alias("opened_at"),
        col("closing.since").alias("closed_at"),
        coalesce("closing.status", "status").alias("outcome"),
    )


def store_legacy_package_cases(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the history of legacy packages on new-version contracts to the table store."""
    with TableStore(spark, output_dir).transaction() as txn:
        txn.replace(CASES_TABLE, legacy_package_cases(spark, source, rules))
    return txn[CASES_TABLE]


def _build_status_timelines(
    leases: DataFrame, contracts: DataFrame, rules: Rules
) -> DataFrame:
    """Return `status` at each lease change, and at contract changes that open or close a case."""

    def flag_violation(df: DataFrame, terms_col: str) -> DataFrame:
        with_dates = df.withColumns(
            {name: col(terms_col)[name] for name in ("consent_date", "sign_date")}
        )
        is_candidate = col("terms.is_suspect") & col(terms_col).is_converted
        is_violation = (
            is_candidate & is_since_consent(rules) & is_not_on_service_start_day()
        )
        return with_dates.withColumn(f"offends_{terms_col}", holds(is_violation))

    periods = leases.select(
        *("id", "since", "until", "terms", "terms.contract_id", "terms.create_date"),
        struct("id", "since").alias("period"),
    )
    contracts = contracts.toDF(
        "contract_id", "contract_since", "contract_until", "now", "before"
    )
    # Null means unbounded, and both `greatest` and `least` skip nulls.
    valid_from = greatest("since", "contract_since")
    valid_to = least("until", "contract_until")
    statuses = {
        "open": col("offends_now"),
        "deleted": isnull("terms"),
        "rebooked": ~col("terms.has_old_package"),
        "reverted": col("now.is_reverted"),
    }
    return (
        join_skewed(periods, contracts, ["contract_id"], "period", "left")
        .where(~holds(valid_from >= valid_to))
        .transform(flag_violation, "now")
        .transform(flag_violation, "before")
        .where(
            valid_from.eqNullSafe(col("since"))
            | is_distinct_from("offends_now", "offends_before")
        )
        .select(
            "id",
            "contract_id",
            valid_from,
            first_matching_label(statuses, otherwise="other"),
        )
        .toDF("lease_id", "contract_id", "since", "status")
    )


def _lease_periods(tables: Tables, rules: Rules) -> DataFrame:
    """Return validity periods for leases that were ever countable with a legacy package.

    A few other leases may be included as Bloom filter false positives.
    """
    is_candidate = is_countable(rules) & has_legacy_package(rules)
    terms = struct(
        holds(is_candidate).alias("is_suspect"),
        holds(has_legacy_package(rules)).alias("has_old_package"),
        "contract_id",
        "create_date",
    )
    initial = tables["leasing"].where(is_candidate)
    feed = tables["leasing_feed"]
    candidate_ids = initial.select("id").union(feed.where(is_candidate).select("id"))
    states = _build_state_history(
        initial, bloom_prefilter(feed, candidate_ids, "id"), terms
    )
    return _build_validity_periods(states, feed)


def _contract_periods(tables: Tables, rules: Rules) -> DataFrame:
    """Return contract validity periods covering all time, with null terms while one is absent."""
    is_new = is_on_new_version(rules)
    terms = struct(
        holds(is_on_legacy_version(rules)).alias("is_reverted"),
        *(
            when(is_new, col(c)).alias(c)
            for c in ("partner_id", "consent_date", "sign_date")
        ),
    )
    initial = tables["contract"]
    feed = tables["contract_feed"]
    new_ids = feed.select("id").distinct().join(initial, "id", "left_anti")
    states = _build_state_history(initial, feed, terms).unionByName(
        new_ids, allowMissingColumns=True
    )

    employers = select_keys_with_marker(tables.employers, "partner_id", "is_converted")
    partner_ids = initial.select(terms["partner_id"]).union(
        feed.select(terms["partner_id"])
    )
    states = states.withColumns(
        {"partner_id": col("terms.partner_id"), "state_id": struct("id", "changed_at")}
    )
    joined = join_skewed(
        states,
        employers,
        ["partner_id"],
        "state_id",
        "left",
        like=partner_ids.toDF("partner_id"),
    )
    terms = (
        col("terms")
        .withField("is_converted", col("is_converted"))
        .dropFields("partner_id")
    )
    return _build_validity_periods(
        joined.select("id", "changed_at", terms.alias("terms")), feed
    )


def _build_state_history(
    initial: DataFrame, feed: DataFrame, terms: Column
) -> DataFrame:
    """Return each id's `terms` initially and at each change timestamp; null after a delete."""
    new_terms = when(~is_delete(), terms).alias("terms")
    changes = feed.select("id", "changed_at", "change_id", new_terms)
    latest = get_latest_changes(changes, "changed_at").drop("change_id")
    return latest.unionByName(
        initial.select("id", terms.alias("terms")), allowMissingColumns=True
    )


def _build_validity_periods(states: DataFrame, feed: DataFrame) -> DataFrame:
    periods = (
        build_window(states, ["id"], ["changed_at"], like=feed)
        .with_previous("terms", "terms_before")
        .where(is_distinct_from("terms", "terms_before") | isnull("changed_at"))
        .with_next("changed_at", "until")
    )
    return periods.rows().selectExpr(
        "id", "changed_at AS since", "until", "terms", "terms_before"
    )
