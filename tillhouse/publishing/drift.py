"""Detect and repair drift from incremental publishing: rows that changed outside any published date window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import named
from tillhouse.functions.dates import column_as_date
from tillhouse.operators.joins import flag_members, semi_join, anti_join
from tillhouse.operators.shapes import union_by_name
from tillhouse.publishing.warehouse import Decryption, TableReader, Warehouse
from tillhouse.storage.scratch import materialize, materialize_and_count

SAME = "SAME"


def compare_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    report_columns: Sequence[str] = (),
) -> DataFrame:
    """Diff two DataFrames with a null-safe full outer join, returning `finding` and `changed_columns` per key.

    `finding` is MISSING for source-only keys, SURPLUS for target-only keys, and otherwise CHANGED or SAME.
    Each of `report_columns` is returned as source_<name> and target_<name>. Keys must be unique on both sides.
    """
    source_row = F.col("_source")
    target_row = F.col("_target")
    sides = source_df.select(F.struct("*").alias("_source")), target_df.select(
        F.struct("*").alias("_target")
    )
    joined_df = sides[0].join(
        sides[1], [source_row[key].eqNullSafe(target_row[key]) for key in keys], "full"
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~source_row[name].eqNullSafe(target_row[name]), name)
            for name in sorted(source_df.columns)
        ),
    )
    finding = (
        F.when(target_row.isNull(), "MISSING")
        .when(source_row.isNull(), "SURPLUS")
        .when(changed_columns != "", "CHANGED")
    )
    return joined_df.select(
        *(F.coalesce(source_row[key], target_row[key]).alias(key) for key in keys),
        finding.otherwise(SAME).alias("finding"),
        F.when(finding == "CHANGED", changed_columns).alias("changed_columns"),
        *(
            F.col(f"_{side}")[name].alias(f"{side}_{name}")
            for name in report_columns
            for side in ("source", "target")
        ),
    )


def repair_drift(
    warehouse: Warehouse,
    tables: TableReader,
    name: str,
    keys: Sequence[str],
    date_column: str,
    *,
    target: str | None = None,
    report_columns: Sequence[str] = (),
) -> DataFrame:
    """Reconcile an entire published table with its source table, atomically republishing drifted days per `src`.

    Returns the pre-repair comparison, with rows on those days flagged as `republished`. The mismatched rows
    overwrite the `<target>_findings` table. Raises RuntimeError if any mismatch remains after the repair.
    """
    target = target or name
    encrypted_df = tables.read(name)
    table = warehouse.table(target)
    source_df = warehouse.cipher.decrypt_all(encrypted_df)
    partition_columns = ["src"] if "src" in encrypted_df.columns else []
    keys = list(dict.fromkeys([*partition_columns, *keys, date_column]))
    is_mismatch = F.col("finding") != SAME

    def with_day_key(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_day",
            F.struct(
                *map(named, partition_columns),
                column_as_date(df, date_column).alias("day"),
            ),
        )

    comparison_df, mismatch_count = materialize_and_count(
        with_day_key(compare_rows(source_df, table.read(), keys, report_columns)),
        is_mismatch,
    )
    drifted_days_df = materialize(
        comparison_df.filter(is_mismatch).select("_day").distinct()
    )
    warehouse.table(f"{target}_findings").overwrite(
        comparison_df.filter(is_mismatch).drop("_day")
    )
    if mismatch_count:
        decryption = Decryption(
            semi_join(with_day_key(encrypted_df), drifted_days_df, ["_day"]), warehouse
        )
        decryption.check(decryption.rows.count())
        replacement_df = semi_join(with_day_key(source_df), drifted_days_df, ["_day"])
        table.rewrite(
            affected=lambda existing_df: semi_join(
                with_day_key(existing_df), drifted_days_df, ["_day"]
            ),
            change=lambda existing_df: union_by_name(
                anti_join(with_day_key(existing_df), drifted_days_df, ["_day"]),
                replacement_df,
            ).drop("_day"),
        )
        if (
            not compare_rows(source_df, table.read(), keys)
            .filter(is_mismatch)
            .isEmpty()
        ):
            raise RuntimeError(
                f"{target} still differs from its source; are {', '.join(keys)} its key?"
            )
    return flag_members(comparison_df, drifted_days_df, ["_day"], "republished").drop(
        "_day"
    )
