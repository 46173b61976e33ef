"""The reporting chain of employees: depth, top manager, and team roll-ups.

Chains are followed with iterative joins, never a driver-side walk.  Depths use
pointer doubling: each round replaces every employee's pointer by its
pointer's pointer, so a chain of length d resolves in about log2(d) rounds.
Teams use the set of (member, manager) pairs along every chain, grown one
step per round and stopped at a repeat, so loops end.  Each round's result is
checkpointed to the shared checkpoint folder to keep the plan short.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.money import as_money
from encore.operators.basics import invoices
from encore.sources.store import Store


def employee_hierarchy(store: Store) -> DataFrame:
    """Each employee's depth below the top of its chain and that top manager's id.

    The top is the first employee on the chain with a NULL ``reports_to``.  A
    chain that reaches an unknown manager id, or loops, is ``chain_broken``
    with NULL depth and top manager.
    """
    emp = store.employee.select("employee_id", "reports_to").dropDuplicates(["employee_id"])
    n = emp.count()
    ids = emp.select(F.col("employee_id").alias("ptr"), F.lit(True).alias("is_employee"))
    # ptr: where the walk currently stands; steps: how far it has come; state:
    # 'top' (reached a NULL reports_to), 'broken' (reached an unknown id) or 'walk'.
    start = (
        emp.join(ids, emp["reports_to"] == ids["ptr"], "left")
        .select(
            "employee_id",
            F.when(F.col("reports_to").isNull(), F.col("employee_id")).otherwise(F.col("reports_to")).alias("ptr"),
            F.when(F.col("reports_to").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("steps"),
            F.when(F.col("reports_to").isNull(), F.lit("top"))
            .when(F.col("is_employee").isNull(), F.lit("broken"))
            .otherwise(F.lit("walk"))
            .alias("state"),
        )
    )
    cur = start
    for _ in range(max(1, math.ceil(math.log2(max(n, 2)))) + 1):
        hop = cur.select(
            F.col("employee_id").alias("ptr"),
            F.col("ptr").alias("next_ptr"),
            F.col("steps").alias("next_steps"),
            F.col("state").alias("next_state"),
        )
        walking = F.col("state") == "walk"
        cur = (
            cur.join(hop, "ptr", "left")
            .select(
                "employee_id",
                F.when(walking, F.col("next_ptr")).otherwise(F.col("ptr")).alias("ptr"),
                F.when(walking, F.col("steps") + F.col("next_steps")).otherwise(F.col("steps")).alias("steps"),
                F.when(walking, F.col("next_state")).otherwise(F.col("state")).alias("state"),
            )
            .checkpoint()
        )
    ok = F.col("state") == "top"
    return cur.select(
        "employee_id",
        F.when(ok, F.col("steps")).cast("int").alias("depth"),
        F.when(ok, F.col("ptr")).cast("bigint").alias("top_manager_id"),
        (~ok).alias("chain_broken"),
    )


def chain_pairs(store: Store) -> DataFrame:
    """Distinct (member, manager) pairs: every employee on a member's chain, itself included.

    Grown one reporting step per round from the member's own pair; a pair
    already found is not followed again, so loops and broken chains end.
    """
    emp = store.employee.select("employee_id", "reports_to").dropDuplicates(["employee_id"])
    known = emp.select("employee_id")
    pairs = known.select(F.col("employee_id").alias("member"), F.col("employee_id").alias("manager")).checkpoint()
    frontier = pairs
    while True:
        step = (
            frontier.join(emp, frontier["manager"] == emp["employee_id"])
            .select("member", F.col("reports_to").alias("manager"))
            .where(F.col("manager").isNotNull())
            .join(known.withColumnRenamed("employee_id", "manager"), "manager", "left_semi")
            .join(pairs, ["member", "manager"], "left_anti")
            .distinct()
            .checkpoint()
        )
        if step.isEmpty():
            return pairs
        pairs = pairs.unionByName(step).checkpoint()
        frontier = step


def support_rep_team_revenue(store: Store) -> DataFrame:
    """Per employee: team size, customers served by the team and their header revenue.

    A team is the employee and everyone whose reporting chain reaches them,
    each once even where a chain loops.  Revenue counts each invoice once;
    NULL totals are skipped and a team without sales has 0.
    """
    revenue = invoices(store).groupBy("customer_id").agg(F.sum("total").alias("revenue"))
    per_rep = (
        store.store_customer.select("customer_id", F.col("support_rep_id").alias("member"))
        .where(F.col("member").isNotNull())
        .join(revenue, "customer_id", "left")
        .groupBy("member")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    )
    pairs = chain_pairs(store)
    return (
        pairs.join(per_rep, "member", "left")
        .groupBy(F.col("manager").alias("employee_id"))
        .agg(
            F.count(F.lit(1)).alias("team_size"),
            F.coalesce(F.sum("customers"), F.lit(0)).cast("bigint").alias("customers"),
            as_money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("total_revenue"),
        )
    )


# Reference SQL (DuckDB): recursive walks up the chain.

EMPLOYEE_HIERARCHY_SQL = """
WITH RECURSIVE walk(employee_id, cur, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM employee
  UNION ALL
  SELECT w.employee_id, e.reports_to, w.steps + 1, list_append(w.path, e.reports_to)
  FROM walk w JOIN employee e ON e.employee_id = w.cur
  WHERE e.reports_to IS NOT NULL AND NOT list_contains(w.path, e.reports_to)
),
ends AS (
  SELECT w.employee_id, w.cur, w.steps, e.employee_id IS NOT NULL AS known, e.reports_to
  FROM walk w LEFT JOIN employee e ON e.employee_id = w.cur
  QUALIFY ROW_NUMBER() OVER (PARTITION BY w.employee_id ORDER BY w.steps DESC) = 1
)
SELECT employee_id,
       CASE WHEN known AND reports_to IS NULL THEN CAST(steps AS INTEGER) END AS depth,
       CASE WHEN known AND reports_to IS NULL THEN cur END AS top_manager_id,
       NOT (known AND reports_to IS NULL) AS chain_broken
FROM ends
"""

SUPPORT_REP_TEAM_REVENUE_SQL = """
WITH RECURSIVE walk(member, manager, path) AS (
  SELECT employee_id, employee_id, [employee_id] FROM employee
  UNION ALL
  SELECT w.member, e.reports_to, list_append(w.path, e.reports_to)
  FROM walk w JOIN employee e ON e.employee_id = w.manager
  WHERE e.reports_to IS NOT NULL AND e.reports_to IN (SELECT employee_id FROM employee)
    AND NOT list_contains(w.path, e.reports_to)
),
pairs AS (SELECT DISTINCT member, manager FROM walk),
rev AS (SELECT customer_id, SUM(total) AS r FROM (SELECT DISTINCT * FROM invoice) GROUP BY customer_id),
per AS (
  SELECT c.support_rep_id AS member, COUNT(*) AS customers, SUM(rev.r) AS r
  FROM store_customer c LEFT JOIN rev ON rev.customer_id = c.customer_id
  WHERE c.support_rep_id IS NOT NULL GROUP BY c.support_rep_id)
SELECT p.manager AS employee_id, COUNT(*) AS team_size, CAST(coalesce(SUM(per.customers), 0) AS BIGINT) AS customers,
       CAST(coalesce(SUM(per.r), 0) AS DECIMAL(38,2)) AS total_revenue
FROM pairs p LEFT JOIN per ON per.member = p.member
GROUP BY p.manager
"""
