"""Parse the raw lines of contract export files into typed rows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, size, split, substring_index, when
from pyspark.sql.types import BooleanType, DateType, IntegralType

from spokewise.functions.labels import first_matching_label
from spokewise.functions.parsing import parse_field
from spokewise.sources.schemas import CONTRACT_SCHEMA
from spokewise.sources.store import Snapshot, TableStore
from spokewise.sources.tables import Source, Tables

ACCEPTED = "exported_contracts"
QUARANTINE = "export_quarantine"

_SEPARATOR = ";"
_COLUMNS = {
    ACCEPTED: ["line_id", "file_name", *CONTRACT_SCHEMA.names],
    QUARANTINE: ["line_id", "file_name", "line", "reject_reason"],
}


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add the contract columns and the first matching `reject_reason` to each data line.

    Headers and blank lines are dropped. The format has no quoting, and whitespace is not trimmed.
    """
    line, fields = col("line"), col("fields")
    raw_cols = {
        name: get(fields, position)
        for position, name in enumerate(CONTRACT_SCHEMA.names)
    }

    def any_malformed(data_type: type) -> Column:
        names = [
            field.name
            for field in CONTRACT_SCHEMA
            if isinstance(field.dataType, data_type)
        ]
        return reduce(or_, ((raw_cols[name] != "") & isnull(name) for name in names))

    reject_conditions = {
        "field_count": size(fields) != len(CONTRACT_SCHEMA),
        "missing_id": raw_cols["id"] == "",
        "bad_integer": any_malformed(IntegralType),
        "bad_date": any_malformed(DateType),
        "bad_boolean": any_malformed(BooleanType),
    }
    typed_cols = {
        field.name: parse_field(raw_cols[field.name], field.dataType)
        for field in CONTRACT_SCHEMA
    }
    return (
        lines.where((line != "") & (substring_index(line, _SEPARATOR, 1) != "id"))
        .withColumn("fields", split(line, _SEPARATOR))
        .withColumns(typed_cols)
        .withColumn("reject_reason", first_matching_label(reject_conditions))
        .drop("fields")
    )


def ingest_contract_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Store valid export lines as contracts, quarantine the rest with a reason, and return both.

    Previously ingested lines are skipped, so the job can be rerun as new files arrive.
    """
    lines = Tables(spark, source)["contract_export"]
    is_rejected = col("reject_reason").isNotNull()
    with TableStore(spark, output_dir).transaction() as txn:
        if ACCEPTED in txn:
            lines = lines.join(_read_stored_lines(txn), "line_id", "left_anti")
        parsed = parse_export_lines(lines).withColumn(
            "line", when(is_rejected, col("line"))
        )
        txn.append_routed(
            parsed, when(is_rejected, QUARANTINE).otherwise(ACCEPTED), _COLUMNS
        )
    return _read_stored_lines(txn)


def _read_stored_lines(snapshot: Snapshot) -> DataFrame:
    all_lines = snapshot[ACCEPTED].unionByName(
        snapshot[QUARANTINE], allowMissingColumns=True
    )
    return all_lines.select("line_id", *CONTRACT_SCHEMA.names, "reject_reason")
