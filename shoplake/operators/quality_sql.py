"""DuckDB SQL for the quality run and source freshness, as a second engine's answer."""

from shoplake.operators.marts_sql import select_from_models
from shoplake.sources.declarations import FRESHNESS_RULES, MODEL_CHECKS


def _check_sql(table: str, column: str, check: str, values: tuple[str, ...]) -> str:
    if check == "not_null":
        n = f"(SELECT count(*) FROM {table} WHERE {column} IS NULL)"
    elif check == "unique":
        n = (f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
             f"GROUP BY {column} HAVING count(*) > 1))")
    else:
        allowed = ", ".join(f"'{v}'" for v in values)
        n = (f"(SELECT count(DISTINCT {column}) FROM {table} "
             f"WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed}))")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
            f"CAST({n} AS BIGINT) AS failures")


RUN_QUALITY_CHECKS = select_from_models(
    "SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_check_sql(c.table, c.column, c.check, c.values) for c in MODEL_CHECKS)
    + "\n) checks"
)

SOURCE_FRESHNESS = "\nUNION ALL\n".join(
    f"""SELECT '{r.source}' AS source_name, max_loaded_at,
       TIMESTAMP '2026-07-01 00:00:00' AS snapshotted_at,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max_loaded_at)) / 1e6 AS age_seconds,
       CASE WHEN max_loaded_at IS NULL
                 OR epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max_loaded_at)
                    > {int(r.error_days * 86400)} * CAST(1000000 AS BIGINT) THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max_loaded_at)
                    > {int(r.warn_days * 86400)} * CAST(1000000 AS BIGINT) THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max({r.loaded_at}) AS max_loaded_at FROM {r.source})"""
    for r in FRESHNESS_RULES
)
