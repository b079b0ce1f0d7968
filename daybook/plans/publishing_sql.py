"""Reference SQL (DuckDB dialect) for publishing behind a quality gate, used to test it."""

from __future__ import annotations

from daybook.plans.daily_sql import RUNS_CTES

QUALITY_GATED_PUBLISH_SQL = f"""WITH {RUNS_CTES},
lines AS (
    SELECT run_date, 'orders' AS line_table, rejection_reason, versions AS n FROM tagged_orders
    UNION ALL
    SELECT run_date, 'order_items', rejection_reason, 1 FROM tagged_items
),
totals AS (SELECT run_date, line_table, sum(n) AS total FROM lines GROUP BY run_date, line_table),
breaches AS (
    SELECT run_date, rejection_reason
    FROM lines JOIN totals USING (run_date, line_table)
    WHERE rejection_reason IS NOT NULL
    GROUP BY run_date, line_table, rejection_reason
    HAVING count(*) > 0.25 * any_value(total)
),
held AS (SELECT run_date, list_sort(list(DISTINCT rejection_reason)) AS found FROM breaches GROUP BY run_date)
SELECT d.run_date,
    CASE WHEN d.run_date NOT IN (SELECT run_date FROM ok_run_dates) THEN 'failed'
         WHEN found IS NOT NULL THEN 'held' ELSE 'published' END AS decision,
    coalesce(found, []) AS breaches
FROM (SELECT DISTINCT run_date FROM landing_files) d LEFT JOIN held USING (run_date)"""
