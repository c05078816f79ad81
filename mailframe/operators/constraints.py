"""Warehouse integrity constraints. Parquet enforces none, so they are checked and applied here."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from mailframe.operators.joins import SkewedKeys, join_dimension
from mailframe.schema import RECIPIENT_KEY, RECIPIENT_TYPES, SCHEMAS, Warehouse

PRIMARY_KEYS = {
    "persons": ["person_id"],
    "domains": ["domain_id"],
    "emails": ["email_id"],
    "email_recipients": RECIPIENT_KEY,
}
UNIQUE_COLUMNS = [("persons", "email"), ("domains", "domain"), ("emails", "message_id")]
NOT_NULL_COLUMNS = [
    ("persons", "email"),
    ("domains", "domain"),
    ("email_recipients", "email_id"),
    ("email_recipients", "person_id"),
]
# (table, column, referenced table)
FOREIGN_KEYS = [
    ("emails", "from_person_id", "persons"),
    ("emails", "from_domain_id", "domains"),
    ("email_recipients", "email_id", "emails"),
    ("email_recipients", "person_id", "persons"),
    ("email_recipients", "domain_id", "domains"),
]
# The `validate_recipients` outcomes that indicate a constraint violation.
INVALID_OUTCOMES = (
    "missing_key",
    "bad_type",
    "unknown_email",
    "unknown_person",
    "unknown_domain",
)


def check_constraints(warehouse: Warehouse) -> DataFrame:
    """Return each constraint's kind, target and violation count. As in SQL, nulls only violate not_null."""
    tables = warehouse._asdict()
    is_invalid_type = ~col("recipient_type").isin(*RECIPIENT_TYPES)
    constraints = [
        *(
            ("primary_key", table, _count_duplicates(tables[table], key))
            for table, key in PRIMARY_KEYS.items()
        ),
        *(
            ("unique", f"{table}.{column}", _count_duplicates(tables[table], [column]))
            for table, column in UNIQUE_COLUMNS
        ),
        *(
            (
                "not_null",
                f"{table}.{column}",
                _find_violations(tables[table], isnull(column)),
            )
            for table, column in NOT_NULL_COLUMNS
        ),
        *(
            (
                "foreign_key",
                f"{table}.{column}",
                _count_orphans(
                    tables[table], column, tables[parent], *PRIMARY_KEYS[parent]
                ),
            )
            for table, column, parent in FOREIGN_KEYS
        ),
        (
            "check",
            "email_recipients.recipient_type",
            _find_violations(warehouse.email_recipients, is_invalid_type),
        ),
    ]
    violation_dfs = [
        df.selectExpr(f"'{kind}' AS kind", f"'{target}' AS target", "n")
        for kind, target, df in constraints
    ]
    values_sql = ", ".join(
        f"('{kind}', '{target}', 0L)" for kind, target, _ in constraints
    )
    zero_counts_df = warehouse.emails.sparkSession.sql(
        f"VALUES {values_sql} AS rules(kind, target, n)"
    )
    return (
        functools.reduce(DataFrame.union, violation_dfs, zero_counts_df)
        .groupBy("kind", "target")
        .agg(F.sum("n").alias("violations"))
    )


def validate_recipients(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate staged recipient rows, adding each row's count (`copies`) and validation `outcome`.

    The outcome is the first of INVALID_OUTCOMES that applies, else 'already_stored', else 'superseded' if
    a valid row with the same key has a smaller domain_id (nulls last), else 'inserted'.
    """
    columns = SCHEMAS["email_recipients"].names
    deduped_df = staged_df.groupBy(columns).agg(count("*").alias("copies"))
    joined_df = deduped_df
    for table, key in PRIMARY_KEYS.items():
        existing_keys_df = getattr(warehouse, table).select(
            *key, lit(True).alias(f"in_{table}")
        )
        joined_df = join_dimension(
            joined_df, existing_keys_df, key, "left", SkewedKeys(deduped_df, *key)
        )

    valid_domain_df = join_dimension(
        staged_df.select(columns).distinct(),
        warehouse.domains.select("domain_id"),
        "domain_id",
        "semi",
    )
    min_domain_df = valid_domain_df.groupBy(RECIPIENT_KEY).agg(
        F.min("domain_id").alias("smallest_domain_id")
    )
    joined_df = join_dimension(
        joined_df,
        min_domain_df,
        RECIPIENT_KEY,
        "left",
        SkewedKeys(deduped_df, *RECIPIENT_KEY),
    )
    outcome = (
        when(isnull("email_id") | isnull("person_id"), "missing_key")
        .when(
            isnull("recipient_type") | ~col("recipient_type").isin(*RECIPIENT_TYPES),
            "bad_type",
        )
        .when(isnull("in_emails"), "unknown_email")
        .when(isnull("in_persons"), "unknown_person")
        .when(isnull("in_domains") & isnotnull("domain_id"), "unknown_domain")
        .when(col("in_email_recipients"), "already_stored")
        .when(~col("domain_id").eqNullSafe(col("smallest_domain_id")), "superseded")
        .otherwise("inserted")
    )
    return joined_df.select(*columns, "copies", outcome.alias("outcome"))


def _count_duplicates(df: DataFrame, key_columns: list[str]) -> DataFrame:
    return (
        df.dropna(subset=key_columns)
        .groupBy(key_columns)
        .agg((count("*") - 1).alias("n"))
    )


def _find_violations(df: DataFrame, is_violation: Column) -> DataFrame:
    return df.filter(is_violation).selectExpr("1L AS n")


def _count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count rows per foreign key value with no parent. Aggregating before the join avoids skew."""
    key_counts_df = (
        child_df.dropna(subset=foreign_key)
        .groupBy(foreign_key)
        .agg(count("*").alias("n"))
    )
    return key_counts_df.join(
        parent_df.select(col(parent_key).alias(foreign_key)), foreign_key, "left_anti"
    )
