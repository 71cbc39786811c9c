"""SQL definitions of the nine published gold views.

Each statement reads the governed copies through ``{name}`` placeholders
(``{agents}``, ``{customers}``, ``{policies}``, ``{products}``, ``{claims}``,
``{premium}``) and computes the same rows as the DataFrame function of the
same name in :mod:`strata.plans.gold`. Facts are aggregated before they meet
dimensions, as in the DataFrame versions.
"""

from __future__ import annotations

AGENT_PERFORMANCE_SQL = """
WITH prem AS (
  SELECT policy_id, COUNT(*) AS np, SUM(premium_amount) AS sp FROM {premium} GROUP BY policy_id
), clm AS (
  SELECT policy_id, COUNT(*) AS nc, SUM(amount) AS sc FROM {claims} GROUP BY policy_id
), pv AS (
  SELECT agent_id, policy_id, COUNT(*) AS v FROM {policies}
  WHERE agent_id IS NOT NULL AND policy_id IS NOT NULL GROUP BY agent_id, policy_id
), per_agent AS (
  SELECT pv.agent_id, COUNT(*) AS num_policies,
         SUM(pv.v * prem.sp * GREATEST(COALESCE(clm.nc, 0), 1)) AS wp,
         SUM(pv.v * clm.sc * GREATEST(COALESCE(prem.np, 0), 1)) AS wc
  FROM pv LEFT JOIN prem ON pv.policy_id = prem.policy_id LEFT JOIN clm ON pv.policy_id = clm.policy_id
  GROUP BY pv.agent_id
), agent_claims AS (
  SELECT pv.agent_id, COUNT(DISTINCT c.claim_id) AS num_claims
  FROM (SELECT DISTINCT policy_id, claim_id FROM {claims} WHERE claim_id IS NOT NULL) c
  JOIN pv ON c.policy_id = pv.policy_id GROUP BY pv.agent_id
), grp AS (
  SELECT agent_id, first_name, last_name, COUNT(*) AS a FROM {agents} GROUP BY agent_id, first_name, last_name
)
SELECT grp.agent_id, grp.first_name, grp.last_name,
       CAST(COALESCE(per_agent.num_policies, 0) AS BIGINT) AS num_policies,
       CAST(ROUND(grp.a * per_agent.wp, 2) AS DOUBLE) AS total_premium,
       CAST(COALESCE(agent_claims.num_claims, 0) AS BIGINT) AS num_claims,
       CAST(grp.a * per_agent.wc AS BIGINT) AS total_claim_amount
FROM grp LEFT JOIN per_agent ON grp.agent_id = per_agent.agent_id
LEFT JOIN agent_claims ON grp.agent_id = agent_claims.agent_id
"""

AGENT_LANGUAGE_DISTRIBUTION_SQL = """
SELECT language_code, COUNT(DISTINCT agent_id) AS num_agents
FROM (SELECT agent_id, explode(languages) AS language_code FROM {agents})
GROUP BY language_code
ORDER BY num_agents DESC, language_code ASC NULLS LAST
"""

CUSTOMER_INCOME_DISTRIBUTION_SQL = """
SELECT first_name, last_name, email, address, income,
       CASE WHEN income < 250000 THEN 'low' WHEN income < 1000000 THEN 'medium' ELSE 'high' END AS income_level
FROM (
  SELECT first_name, last_name, email, address, SUM(CAST(income AS BIGINT)) AS income
  FROM {customers} WHERE __END_AT IS NULL GROUP BY ALL
)
ORDER BY income DESC NULLS LAST, first_name, last_name, email, address
"""

AGENTS_WITH_FLAGGED_PAYMENTS_SQL = """
WITH paid AS (
  SELECT agent_id, payment_date FROM {premium} WHERE paid_flag
), c AS (
  SELECT agent_id, payment_date, COUNT(*) AS payment_count FROM paid
  WHERE payment_date IS NOT NULL GROUP BY agent_id, payment_date
), d AS (
  SELECT payment_date, AVG(payment_count) AS day_avg FROM c GROUP BY payment_date
), by_count AS (
  SELECT c.agent_id, 'neobvykly pocet plateb' AS payment_red_flag
  FROM c JOIN d ON c.payment_date = d.payment_date
  GROUP BY c.agent_id, d.day_avg HAVING SUM(c.payment_count) > 2 * d.day_avg
), n AS (
  SELECT agent_id, COUNT(*) AS n FROM paid GROUP BY agent_id
), t AS (
  SELECT percentile_disc(0.95) WITHIN GROUP (ORDER BY n) AS p95 FROM n
), by_volume AS (
  SELECT n.agent_id, 'vyssi objem prijatych platieb' AS payment_red_flag FROM n JOIN t ON n.n > t.p95
), flags AS (
  SELECT * FROM by_count UNION SELECT * FROM by_volume
)
SELECT DISTINCT f.agent_id, a.first_name, a.last_name, f.payment_red_flag
FROM flags f LEFT JOIN {agents} a ON f.agent_id = a.agent_id
"""

COVERAGE_DISTRIBUTION_SQL = """
SELECT coverage_name, coverage_count,
       CAST(ROW_NUMBER() OVER (ORDER BY coverage_count DESC, coverage_name ASC NULLS LAST) AS INT) AS coverage_position
FROM (
  SELECT coverage_name, COUNT(coverage_name) AS coverage_count
  FROM (SELECT explode(coverages) AS coverage_name FROM {policies} WHERE __END_AT IS NULL)
  GROUP BY coverage_name
)
ORDER BY coverage_position
"""

DAILY_PREMIUM_TREND_SQL = """
WITH d AS (
  SELECT payment_date, ROUND(SUM(premium_amount), 2) AS daily_paymend FROM {premium} WHERE paid_flag GROUP BY payment_date
), l AS (
  SELECT payment_date, daily_paymend,
         LAG(daily_paymend, 1, CAST(0 AS DOUBLE)) OVER (ORDER BY payment_date ASC NULLS FIRST) AS prev
  FROM d
)
SELECT payment_date, daily_paymend,
       CASE WHEN prev = 0 THEN CAST(NULL AS DOUBLE)
            ELSE CAST(ROUND(try_divide(TRY_CAST(daily_paymend AS DECIMAL(20,2)) - TRY_CAST(prev AS DECIMAL(20,2)),
                                       TRY_CAST(prev AS DECIMAL(20,2))), 2) AS DOUBLE) END
         AS payment_ratio_act_day_vs_prev_day
FROM l ORDER BY payment_date ASC NULLS FIRST
"""

CLAIM_RATIO_PER_PRODUCT_SQL = """
WITH cur AS (
  SELECT policy_id, product_id FROM {policies} WHERE __END_AT IS NULL
), c AS (
  SELECT pr.product_id, pr.product_name, pr.sub_product, SUM(f.s) AS claim_amount
  FROM (SELECT policy_id, SUM(amount) AS s FROM {claims} GROUP BY policy_id) f
  JOIN cur ON f.policy_id = cur.policy_id JOIN {products} pr ON cur.product_id = pr.product_id
  GROUP BY pr.product_id, pr.product_name, pr.sub_product
), p AS (
  SELECT pr.product_id, pr.product_name, pr.sub_product, SUM(f.s) AS premium_amount
  FROM (SELECT policy_id, SUM(premium_amount) AS s FROM {premium} WHERE paid_flag GROUP BY policy_id) f
  JOIN cur ON f.policy_id = cur.policy_id JOIN {products} pr ON cur.product_id = pr.product_id
  GROUP BY pr.product_id, pr.product_name, pr.sub_product
)
SELECT product_id, product_name, sub_product_name, claim_amount, premium_amount,
       CAST(ROUND(try_divide(TRY_CAST(claim_amount AS DECIMAL(20,2)), TRY_CAST(premium_amount AS DECIMAL(20,2))), 2) AS DOUBLE)
         AS claim_ratio
FROM (
  SELECT c.product_id, c.product_name, c.sub_product AS sub_product_name, CAST(c.claim_amount AS BIGINT) AS claim_amount,
         ROUND(p.premium_amount, 2) AS premium_amount
  FROM c JOIN p ON c.product_id = p.product_id
)
ORDER BY claim_ratio DESC NULLS LAST, product_id, product_name, sub_product_name
"""

DAILY_PREMIUM_BY_REGION_SQL = """
WITH f AS (
  SELECT agent_id, snapshot_date, payment_date, SUM(premium_amount) AS s FROM {premium}
  WHERE paid_flag AND agent_id IS NOT NULL AND snapshot_date IS NOT NULL
  GROUP BY agent_id, snapshot_date, payment_date
)
SELECT f.payment_date, a.region, ROUND(SUM(f.s), 2) AS daily_premium
FROM f JOIN {agents} a
  ON f.agent_id = a.agent_id
 AND f.snapshot_date BETWEEN a.__START_AT AND COALESCE(a.__END_AT, DATE'2400-01-01')
GROUP BY f.payment_date, a.region
ORDER BY a.region ASC NULLS FIRST, f.payment_date ASC NULLS FIRST
"""

TOP_CUSTOMERS_BY_PREMIUM_SQL = """
WITH f AS (
  SELECT policy_id, snapshot_date, SUM(premium_amount) AS s FROM {premium}
  WHERE policy_id IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY policy_id, snapshot_date
), held AS (
  SELECT p.customer_id AS holder, f.s FROM f JOIN {policies} p
    ON f.policy_id = p.policy_id
   AND f.snapshot_date BETWEEN p.__START_AT AND COALESCE(p.__END_AT, DATE'2400-01-01')
)
SELECT c.customer_id, c.first_name, c.last_name, ROUND(SUM(held.s), 2) AS paid_premium
FROM held LEFT JOIN (SELECT customer_id, first_name, last_name FROM {customers} WHERE __END_AT IS NULL) c
  ON held.holder = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""

# View name -> (SQL, description comment).
GOLD_VIEWS: dict[str, tuple[str, str]] = {
    "agent_performance_view": (
        AGENT_PERFORMANCE_SQL,
        "Per agent and name: distinct policies and claims with premium and claim totals over the joined rows.",
    ),
    "agent_language_distribution": (
        AGENT_LANGUAGE_DISTRIBUTION_SQL,
        "Distinct agents per spoken language over all agent versions.",
    ),
    "customer_income_distribution": (
        CUSTOMER_INCOME_DISTRIBUTION_SQL,
        "Current customers grouped by name, email and address with summed income and income band.",
    ),
    "agents_with_flagged_payments": (
        AGENTS_WITH_FLAGGED_PAYMENTS_SQL,
        "Agents with unusual paid-payment counts by day average or above the 95th percentile.",
    ),
    "coverage_distribution": (
        COVERAGE_DISTRIBUTION_SQL,
        "Occurrences of each coverage on current policies, ranked.",
    ),
    "daily_premium_trend": (
        DAILY_PREMIUM_TREND_SQL,
        "Paid premium per payment date and its change against the previous payment date.",
    ),
    "claim_ratio_per_product": (
        CLAIM_RATIO_PER_PRODUCT_SQL,
        "Claims against paid premium per product through current policies.",
    ),
    "daily_premium_by_region": (
        DAILY_PREMIUM_BY_REGION_SQL,
        "Paid premium per payment date and the agent region valid at the transaction's snapshot date.",
    ),
    "top_customers_by_premium": (
        TOP_CUSTOMERS_BY_PREMIUM_SQL,
        "Premium per customer holding the policy at each transaction's snapshot date, with current name.",
    ),
}
