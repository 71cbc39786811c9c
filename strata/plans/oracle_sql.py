"""Independent DuckDB statements of what queries return, run over the
delivered feed tables registered as views under their table names. Tests
compare the Spark queries with these statements; they are written from the
query definitions, independently of the Spark code."""

from __future__ import annotations

# Shared parsing expressions; {c} is the raw text column.
_DATE = "CASE WHEN regexp_matches(trim({c}, ' '), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(trim({c}, ' ') AS DATE) END"
_DATE_STRICT = "CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast({c} AS DATE) END"
_INT = "CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?[0-9]+$') THEN try_cast(trim({c}, ' ') AS INTEGER) END"
_DOUBLE = (
    "CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN try_cast(trim({c}, ' ') AS DOUBLE) END"
)
_BOOL = (
    "CASE WHEN lower(trim({c}, ' ')) IN ('t','true','y','yes','1') THEN TRUE "
    "WHEN lower(trim({c}, ' ')) IN ('f','false','n','no','0') THEN FALSE END"
)
_PATH_DATE = (
    "try_cast(replace(nullif(regexp_extract(source_file, '/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1), ''), '/', '-') AS DATE)"
)
_JSON_ARRAY = (
    "CASE WHEN json_type(CASE WHEN json_valid({c}) THEN {c} END) = 'ARRAY' "
    "THEN from_json(CASE WHEN json_valid({c}) THEN {c} END, '[\"VARCHAR\"]') END"
)


def _f(template: str, c: str) -> str:
    return template.format(c=c)


CLAIMS_CLEAN_SQL = f"""
SELECT trim(claim_id, ' ') AS claim_id, trim(policy_id, ' ') AS policy_id, {_f(_DATE, 'claim_date')} AS claim_date,
       {_f(_INT, 'amount')} AS amount, trim(agent_id, ' ') AS agent_id
FROM claim_feed WHERE claim_id IS NOT NULL
"""

CLAIMS_FLAGGED_SQL = f"""
SELECT *, NOT (claim_id IS NOT NULL AND policy_id IS NOT NULL AND agent_id IS NOT NULL AND amount > 0
               AND claim_date IS NOT NULL) AS is_quarantined
FROM ({CLAIMS_CLEAN_SQL})
"""

PREMIUM_CLEAN_SQL = f"""
SELECT trim(premium_txn_id, ' ') AS premium_txn_id, trim(policy_id, ' ') AS policy_id, {_f(_DATE, 'due_date')} AS due_date,
       {_f(_DOUBLE, 'premium_amount')} AS premium_amount, {_f(_BOOL, 'paid_flag')} AS paid_flag,
       {_f(_DATE, 'payment_date')} AS payment_date, {_f(_DATE_STRICT, 'snapshot_date')} AS snapshot_date,
       trim(agent_id, ' ') AS agent_id, source_file, file_mtime
FROM premium_feed WHERE premium_txn_id IS NOT NULL
"""

# Good when (all ids, due date and flag present, amount positive, unpaid) or
# (paid with a payment date and a snapshot date).
PREMIUM_ROUTED_SQL = f"""
SELECT *, NOT ((premium_txn_id IS NOT NULL AND policy_id IS NOT NULL AND agent_id IS NOT NULL AND premium_amount > 0
                AND due_date IS NOT NULL AND paid_flag IS NOT NULL AND paid_flag = FALSE)
               OR (paid_flag = TRUE AND payment_date IS NOT NULL AND snapshot_date IS NOT NULL)) AS is_quarantined
FROM ({PREMIUM_CLEAN_SQL})
"""

PREMIUM_COLS = "premium_txn_id, policy_id, due_date, premium_amount, paid_flag, payment_date, snapshot_date, agent_id"

PREMIUM_FACT_SQL = f"SELECT {PREMIUM_COLS} FROM ({PREMIUM_ROUTED_SQL}) WHERE is_quarantined = FALSE"

POLICIES_FLAGGED_SQL = f"""
SELECT *, NOT (policy_id IS NOT NULL AND agent_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
               AND snapshot_date IS NOT NULL AND premium > 0) AS is_quarantined
FROM (
  SELECT trim(policy_id, ' ') AS policy_id, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
         {_f(_DOUBLE, 'premium')} AS premium, {_PATH_DATE} AS snapshot_date, trim(agent_id, ' ') AS agent_id,
         {_f(_JSON_ARRAY, 'coverages')} AS coverages
  FROM policy_feed
)
"""

FEED_FILES = """
SELECT 'agents' AS feed, source_file, file_mtime FROM agent_feed
UNION ALL SELECT 'customers', source_file, file_mtime FROM customer_feed
UNION ALL SELECT 'policies', source_file, file_mtime FROM policy_feed
"""

ORACLE_SQL: dict[str, str] = {
    "snapshot_date_from_path": f"""
        SELECT feed, source_file, {_PATH_DATE} AS path_date, count(*) AS rows
        FROM ({FEED_FILES}) GROUP BY feed, source_file
    """,
    "late_arrival_report": f"""
        WITH files AS (
          SELECT feed, source_file, {_PATH_DATE} AS path_date, min(file_mtime) AS first_m,
                 max(file_mtime) AS landed_at, count(*) AS rows
          FROM ({FEED_FILES}) GROUP BY feed, source_file
        )
        SELECT a.feed, a.source_file, a.path_date, a.landed_at, a.rows FROM files a
        WHERE a.path_date IS NOT NULL AND EXISTS (
          SELECT 1 FROM files b WHERE b.feed = a.feed AND b.source_file <> a.source_file
             AND b.path_date > a.path_date AND b.first_m < a.landed_at)
    """,
    "refresh_date": """
        SELECT CAST(min(m) AS DATE) AS refresh_date FROM (
          SELECT max(file_mtime) AS m FROM agent_feed UNION ALL SELECT max(file_mtime) FROM customer_feed
          UNION ALL SELECT max(file_mtime) FROM policy_feed UNION ALL SELECT max(file_mtime) FROM product_feed
          UNION ALL SELECT max(file_mtime) FROM claim_feed UNION ALL SELECT max(file_mtime) FROM premium_feed)
    """,
    "duplicate_fact_report": """
        WITH c AS (SELECT claim_id AS id, count(*) AS n FROM claim_feed
                   GROUP BY claim_id, policy_id, claim_date, amount, agent_id),
             p AS (SELECT premium_txn_id AS id, count(*) AS n FROM premium_feed
                   GROUP BY premium_txn_id, policy_id, due_date, premium_amount, paid_flag, payment_date, snapshot_date, agent_id)
        SELECT 'claims' AS feed, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
               (SELECT count(*) FROM (SELECT id FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2))
        FROM c
        UNION ALL
        SELECT 'premium', CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(n) - count(*) AS BIGINT),
               (SELECT count(*) FROM (SELECT id FROM p WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2))
        FROM p
    """,
    "bronze_row_counts": f"""
        SELECT feed, snapshot_date, count(*) AS rows FROM (
          SELECT 'agents' AS feed, {_PATH_DATE} AS snapshot_date FROM agent_feed
          UNION ALL SELECT 'customers', {_PATH_DATE} FROM customer_feed
          UNION ALL SELECT 'policies', {_PATH_DATE} FROM policy_feed
          UNION ALL SELECT 'products', CAST(NULL AS DATE) FROM product_feed
          UNION ALL SELECT 'claims', CAST(NULL AS DATE) FROM claim_feed
          UNION ALL SELECT 'premium', {_f(_DATE_STRICT, 'snapshot_date')} FROM premium_feed
        ) GROUP BY feed, snapshot_date
    """,
    "claims_flagged": CLAIMS_FLAGGED_SQL,
    "silver_claims_fact": f"""
        SELECT claim_id, policy_id, claim_date, amount, agent_id FROM ({CLAIMS_FLAGGED_SQL}) WHERE is_quarantined = FALSE
    """,
    "claims_quarantine": f"""
        SELECT claim_id, policy_id, claim_date, amount, agent_id FROM ({CLAIMS_FLAGGED_SQL}) WHERE is_quarantined = TRUE
    """,
    "premium_flagged": f"SELECT {PREMIUM_COLS}, is_quarantined FROM ({PREMIUM_ROUTED_SQL})",
    "silver_premium_fact": PREMIUM_FACT_SQL,
    "premium_quarantine": f"SELECT {PREMIUM_COLS} FROM ({PREMIUM_ROUTED_SQL}) WHERE is_quarantined = TRUE",
    "premium_quality_strict": f"""
        SELECT {PREMIUM_COLS},
               NOT (coalesce(premium_txn_id IS NOT NULL AND policy_id IS NOT NULL AND agent_id IS NOT NULL
                             AND due_date IS NOT NULL AND paid_flag IS NOT NULL AND snapshot_date IS NOT NULL, FALSE)
                    AND coalesce(premium_amount > 0, FALSE)
                    AND coalesce(paid_flag = FALSE OR (paid_flag = TRUE AND payment_date IS NOT NULL), FALSE)) AS is_quarantined
        FROM ({PREMIUM_CLEAN_SQL})
    """,
    "policies_flagged": POLICIES_FLAGGED_SQL,
    "policies_quarantine": f"""
        SELECT policy_id, customer_id, product_id, premium, snapshot_date, agent_id, coverages
        FROM ({POLICIES_FLAGGED_SQL}) WHERE is_quarantined = TRUE
    """,
    "daily_premium_trend": f"""
        WITH d AS (SELECT payment_date, round(sum(premium_amount), 2) AS daily FROM ({PREMIUM_FACT_SQL})
                   WHERE paid_flag GROUP BY payment_date),
             l AS (SELECT payment_date, daily, lag(daily, 1, 0) OVER (ORDER BY payment_date NULLS FIRST) AS prev FROM d)
        SELECT payment_date, daily AS daily_paymend,
               CASE WHEN prev = 0 THEN NULL ELSE round((daily - prev) / prev, 2) END AS payment_ratio_act_day_vs_prev_day
        FROM l
    """,
    "agents_flagged_per_day": f"""
        WITH c AS (SELECT agent_id, payment_date, count(*) AS payment_count FROM ({PREMIUM_FACT_SQL})
                   WHERE paid_flag AND payment_date IS NOT NULL GROUP BY agent_id, payment_date),
             d AS (SELECT payment_date, avg(payment_count) AS day_avg FROM c GROUP BY payment_date)
        SELECT c.agent_id, c.payment_date, c.payment_count, d.day_avg
        FROM c JOIN d ON c.payment_date = d.payment_date WHERE c.payment_count > 2 * d.day_avg
    """,
    "agent_premium_last_month": f"""
        WITH paid AS (SELECT * FROM ({PREMIUM_FACT_SQL}) WHERE paid_flag),
             m AS (SELECT date_trunc('month', max(payment_date)) AS m0 FROM paid)
        SELECT agent_id, count(*) AS payments, round(sum(premium_amount), 2) AS paid_premium
        FROM paid, m WHERE payment_date >= m0 AND payment_date < m0 + INTERVAL 1 MONTH GROUP BY agent_id
    """,
    "parse_failure_report": f"""
        WITH v AS (
          SELECT 'customers' AS feed, source_file, 'income' AS column_name, income AS value, {_f(_INT, 'income')} IS NULL AS failed
          FROM customer_feed WHERE income IS NOT NULL
          UNION ALL SELECT 'agents', source_file, 'start_date', start_date, {_f(_DATE, 'start_date')} IS NULL
          FROM agent_feed WHERE start_date IS NOT NULL
          UNION ALL SELECT 'policies', source_file, 'premium', premium, {_f(_DOUBLE, 'premium')} IS NULL
          FROM policy_feed WHERE premium IS NOT NULL
          UNION ALL SELECT 'claims', source_file, 'claim_date', claim_date, {_f(_DATE, 'claim_date')} IS NULL
          FROM claim_feed WHERE claim_date IS NOT NULL
          UNION ALL SELECT 'claims', source_file, 'amount', amount, {_f(_INT, 'amount')} IS NULL
          FROM claim_feed WHERE amount IS NOT NULL
          UNION ALL SELECT 'premium', source_file, 'due_date', due_date, {_f(_DATE, 'due_date')} IS NULL
          FROM premium_feed WHERE due_date IS NOT NULL
          UNION ALL SELECT 'premium', source_file, 'payment_date', payment_date, {_f(_DATE, 'payment_date')} IS NULL
          FROM premium_feed WHERE payment_date IS NOT NULL
          UNION ALL SELECT 'premium', source_file, 'snapshot_date', snapshot_date, {_f(_DATE, 'snapshot_date')} IS NULL
          FROM premium_feed WHERE snapshot_date IS NOT NULL
          UNION ALL SELECT 'premium', source_file, 'premium_amount', premium_amount, {_f(_DOUBLE, 'premium_amount')} IS NULL
          FROM premium_feed WHERE premium_amount IS NOT NULL
          UNION ALL SELECT 'premium', source_file, 'paid_flag', paid_flag, {_f(_BOOL, 'paid_flag')} IS NULL
          FROM premium_feed WHERE paid_flag IS NOT NULL
        )
        SELECT feed, source_file, column_name, count(*) AS failures, min(value) AS example
        FROM v WHERE failed GROUP BY feed, source_file, column_name
    """,
}


# -- histories and gold ------------------------------------------------------
_CAP = "lambda w: upper(w[1]) || w[2:]"
_TITLE = "CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(string_split(lower({c}), ' '), " + _CAP + "), ' ') END"


def _valid_json(x: str) -> str:
    """The text when it is valid JSON, else NULL (JSON functions then see NULL)."""
    return f"CASE WHEN json_valid({x}) THEN {x} END"


def _map_array(m: str, key: str) -> str:
    """A key of a JSON object text read as a text array (itself an array or
    an escaped array string)."""
    obj = f"CASE WHEN json_valid({m}) AND json_type({_valid_json(m)}) = 'OBJECT' THEN {m} END"
    v = _valid_json(f"json_extract_string({obj}, '$.{key}')")
    return (
        f"CASE json_type({obj}, '$.{key}') "
        f"WHEN 'ARRAY' THEN from_json(json_extract({obj}, '$.{key}'), '[\"VARCHAR\"]') "
        f"WHEN 'VARCHAR' THEN CASE WHEN json_type({v}) = 'ARRAY' THEN from_json({v}, '[\"VARCHAR\"]') END "
        f"END"
    )


AGENT_TITLES = "('mr.', 'mrs.', 'mr', 'mrs', 'dds', 'phd', 'md')"

AGENTS_FLAGGED_SQL = f"""
SELECT agent_id, email, region, start_date, snapshot_date, first_name, last_name, languages, certifications,
       NOT (last_name IS NOT NULL AND region IS NOT NULL AND snapshot_date IS NOT NULL) AS is_quarantined
FROM (
  SELECT trim(agent_id, ' ') AS agent_id, lower(trim(email, ' ')) AS email,
         {_TITLE.format(c="trim(region, ' ')")} AS region,
         {_f(_DATE, 'start_date')} AS start_date, {_PATH_DATE} AS snapshot_date,
         CASE WHEN len(toks) >= 2 THEN array_to_string(toks[1:len(toks) - 1], ' ') END AS first_name,
         CASE WHEN len(toks) >= 2 THEN toks[-1] END AS last_name,
         {_map_array('metadata', 'languages')} AS languages,
         {_map_array('metadata', 'certifications')} AS certifications
  FROM (
    SELECT *, list_transform(list_filter(string_split(lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')), ' '),
                                         lambda t: t NOT IN {AGENT_TITLES}), {_CAP}) AS toks
    FROM agent_feed
  )
)
"""


def _scd2(good_sql: str, key: str, columns: list[str]) -> str:
    """Type-2 history over good rows ordered by snapshot_date."""
    tracked = [c for c in columns if c not in (key, "snapshot_date")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in tracked)
    row = "row(" + ", ".join(tracked) + ")"
    picks = ", ".join(f"any_value({c}) AS {c}" for c in tracked)
    out = ", ".join("last_seen AS snapshot_date" if c == "snapshot_date" else c for c in columns)
    return f"""
    WITH d AS (
      SELECT * FROM ({good_sql}) WHERE snapshot_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {key}, snapshot_date ORDER BY {order}) = 1
    ), c AS (
      SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1
                     WHEN {row} IS NOT DISTINCT FROM lag({row}) OVER w THEN 0 ELSE 1 END AS new
      FROM d WINDOW w AS (PARTITION BY {key} ORDER BY snapshot_date)
    ), v AS (
      SELECT *, sum(new) OVER (PARTITION BY {key} ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS vid FROM c
    ), g AS (
      SELECT {key}, vid, min(snapshot_date) AS start_at, max(snapshot_date) AS last_seen, {picks}
      FROM v GROUP BY {key}, vid
    )
    SELECT {out}, start_at AS __START_AT, lead(start_at) OVER (PARTITION BY {key} ORDER BY start_at) AS __END_AT FROM g
    """


AGENT_COLUMNS = ["agent_id", "email", "region", "start_date", "snapshot_date", "first_name", "last_name", "languages", "certifications"]
POLICY_COLUMNS = ["policy_id", "customer_id", "product_id", "premium", "snapshot_date", "agent_id", "coverages"]

AGENTS_HISTORY_SQL = _scd2(
    f"SELECT {', '.join(AGENT_COLUMNS)} FROM ({AGENTS_FLAGGED_SQL}) WHERE is_quarantined = FALSE", "agent_id", AGENT_COLUMNS
)
POLICIES_HISTORY_SQL = _scd2(
    f"SELECT {', '.join(POLICY_COLUMNS)} FROM ({POLICIES_FLAGGED_SQL}) WHERE is_quarantined = FALSE", "policy_id", POLICY_COLUMNS
)
CLAIMS_FACT_SQL = f"SELECT claim_id, policy_id, claim_date, amount, agent_id FROM ({CLAIMS_FLAGGED_SQL}) WHERE is_quarantined = FALSE"
PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, max(sub_product) AS sub_product FROM (
  SELECT trim(product_id, ' ') AS product_id, {_TITLE.format(c="trim(product_name, ' ')")} AS product_name,
         {_TITLE.format(c="trim(category, ' ')")} AS category, sub_product
  FROM product_feed WHERE product_id IS NOT NULL
) GROUP BY product_id, product_name, category
"""

_GOLD_CTES = f"""
WITH agents_h AS ({AGENTS_HISTORY_SQL}),
     policies_h AS ({POLICIES_HISTORY_SQL}),
     premium_f AS ({PREMIUM_FACT_SQL}),
     claims_f AS ({CLAIMS_FACT_SQL}),
     products_d AS ({PRODUCTS_SQL})
"""

_REGION_DAILY = """
SELECT f.payment_date, a.region, round(sum(f.premium_amount), 2) AS daily_premium
FROM premium_f f JOIN agents_h a ON f.agent_id = a.agent_id AND a.__START_AT <= f.snapshot_date AND {upper}
WHERE f.paid_flag GROUP BY f.payment_date, a.region
"""

_PERFORMANCE = """
SELECT a.agent_id, a.first_name, a.last_name, count(DISTINCT p.policy_id) AS num_policies,
       round(sum(pr.premium_amount), 2) AS total_premium, count(DISTINCT c.claim_id) AS num_claims,
       CAST(sum(c.amount) AS BIGINT) AS total_claim_amount
FROM {agents} a LEFT JOIN policies_h p ON a.agent_id = p.agent_id
LEFT JOIN premium_f pr ON p.policy_id = pr.policy_id LEFT JOIN claims_f c ON p.policy_id = c.policy_id
GROUP BY a.agent_id, a.first_name, a.last_name
"""

ORACLE_SQL.update(
    {
        "agents_flagged": AGENTS_FLAGGED_SQL,
        "agents_quarantine": f"SELECT {', '.join(AGENT_COLUMNS)} FROM ({AGENTS_FLAGGED_SQL}) WHERE is_quarantined = TRUE",
        "silver_agents_history": AGENTS_HISTORY_SQL,
        "silver_policies_history": POLICIES_HISTORY_SQL,
        "silver_products_dimension": PRODUCTS_SQL,
        "daily_premium_by_region": _GOLD_CTES + _REGION_DAILY.format(upper="f.snapshot_date <= coalesce(a.__END_AT, DATE '2400-01-01')"),
        "daily_premium_by_region_half_open": _GOLD_CTES
        + _REGION_DAILY.format(upper="(a.__END_AT IS NULL OR f.snapshot_date < a.__END_AT)"),
        "coverage_distribution": _GOLD_CTES
        + """
        SELECT coverage_name, count(coverage_name) AS coverage_count,
               CAST(row_number() OVER (ORDER BY count(coverage_name) DESC, coverage_name ASC NULLS LAST) AS INTEGER) AS coverage_position
        FROM (SELECT unnest(coverages) AS coverage_name FROM policies_h WHERE __END_AT IS NULL)
        GROUP BY coverage_name
        """,
        "agent_language_distribution": _GOLD_CTES
        + """
        SELECT language_code, count(DISTINCT agent_id) AS num_agents
        FROM (SELECT agent_id, unnest(languages) AS language_code FROM agents_h) GROUP BY language_code
        """,
        "premium_with_policy_version": _GOLD_CTES
        + """
        SELECT f.premium_txn_id, f.policy_id, f.snapshot_date, f.premium_amount, p.customer_id, p.product_id,
               p.premium AS policy_premium
        FROM premium_f f LEFT JOIN policies_h p ON f.policy_id = p.policy_id AND p.__START_AT <= f.snapshot_date
             AND (p.__END_AT IS NULL OR f.snapshot_date < p.__END_AT)
        WHERE f.paid_flag
        """,
        "claim_ratio_per_product": _GOLD_CTES
        + """
        , cur AS (SELECT policy_id, product_id FROM policies_h WHERE __END_AT IS NULL),
        c AS (SELECT d.product_id, d.product_name, d.sub_product, sum(f.amount) AS claim_amount
              FROM claims_f f JOIN cur ON f.policy_id = cur.policy_id JOIN products_d d ON cur.product_id = d.product_id
              GROUP BY d.product_id, d.product_name, d.sub_product),
        p AS (SELECT d.product_id, round(sum(f.premium_amount), 2) AS premium_amount
              FROM premium_f f JOIN cur ON f.policy_id = cur.policy_id JOIN products_d d ON cur.product_id = d.product_id
              WHERE f.paid_flag GROUP BY d.product_id, d.product_name, d.sub_product)
        SELECT c.product_id, c.product_name, c.sub_product AS sub_product_name, CAST(c.claim_amount AS BIGINT) AS claim_amount,
               p.premium_amount, CASE WHEN p.premium_amount = 0 THEN NULL ELSE round(c.claim_amount / p.premium_amount, 2) END AS claim_ratio
        FROM c JOIN p ON c.product_id = p.product_id
        """,
        "agent_performance": _GOLD_CTES + _PERFORMANCE.format(agents="agents_h"),
        "agent_performance_as_non_member": _GOLD_CTES
        + _PERFORMANCE.format(agents="(SELECT * FROM agents_h WHERE region = 'West')"),
        "agent_performance_true_totals": _GOLD_CTES
        + """
        , s AS (SELECT DISTINCT agent_id, policy_id FROM policies_h WHERE policy_id IS NOT NULL AND agent_id IS NOT NULL),
        pp AS (SELECT s.agent_id, round(sum(f.premium_amount), 2) AS tp FROM s JOIN premium_f f ON s.policy_id = f.policy_id GROUP BY s.agent_id),
        cc AS (SELECT s.agent_id, CAST(sum(f.amount) AS BIGINT) AS tc, count(DISTINCT f.claim_id) AS nc
               FROM s JOIN claims_f f ON s.policy_id = f.policy_id GROUP BY s.agent_id),
        np AS (SELECT agent_id, count(*) AS n FROM s GROUP BY agent_id),
        g AS (SELECT DISTINCT agent_id, first_name, last_name FROM agents_h)
        SELECT g.agent_id, g.first_name, g.last_name, coalesce(np.n, 0) AS num_policies, pp.tp AS total_premium,
               coalesce(cc.nc, 0) AS num_claims, cc.tc AS total_claim_amount
        FROM g LEFT JOIN np ON g.agent_id = np.agent_id LEFT JOIN pp ON g.agent_id = pp.agent_id LEFT JOIN cc ON g.agent_id = cc.agent_id
        """,
        "governed_agents_non_member": _GOLD_CTES
        + """
        SELECT agent_id, '*** REDACTED ***' AS email, region, start_date, snapshot_date, first_name, last_name, languages,
               certifications, __START_AT, __END_AT
        FROM agents_h WHERE region = 'West'
        """,
        "loss_ratio_by_region_month": _GOLD_CTES
        + """
        , p AS (SELECT a.region, date_trunc('month', f.payment_date) AS month, sum(f.premium_amount) AS s
                FROM premium_f f JOIN agents_h a ON f.agent_id = a.agent_id AND a.__START_AT <= f.snapshot_date
                     AND (a.__END_AT IS NULL OR f.snapshot_date < a.__END_AT)
                WHERE f.paid_flag AND f.payment_date IS NOT NULL GROUP BY ALL),
        c AS (SELECT a.region, date_trunc('month', f.claim_date) AS month, sum(f.amount) AS s
              FROM claims_f f JOIN agents_h a ON f.agent_id = a.agent_id AND a.__START_AT <= f.claim_date
                   AND (a.__END_AT IS NULL OR f.claim_date < a.__END_AT)
              GROUP BY ALL)
        SELECT coalesce(p.region, c.region) AS region, CAST(coalesce(p.month, c.month) AS DATE) AS month,
               round(p.s, 2) AS paid_premium, CAST(c.s AS BIGINT) AS claim_amount,
               CASE WHEN round(p.s, 2) = 0 THEN NULL ELSE round(c.s / round(p.s, 2), 4) END AS loss_ratio
        FROM p FULL JOIN c ON p.region = c.region AND p.month = c.month
        """,
    }
)


# -- customers -----------------------------------------------------------------
_CAP_ANY = "lambda w: upper(w[1]) || lower(w[2:])"


def _ws_tokens(c: str, drop: str) -> str:
    return (
        f"list_transform(list_filter(regexp_split_to_array(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+'), "
        f"lambda t: t <> '' AND lower(t) NOT IN {drop}), {_CAP_ANY})"
    )


def _prefs(key: str) -> str:
    obj = "CASE WHEN json_valid(preferences) AND json_type(CASE WHEN json_valid(preferences) THEN preferences END) = 'OBJECT' THEN preferences END"
    return f"json_extract_string({obj}, '$.{key}')"


CUSTOMERS_FLAGGED_SQL = f"""
SELECT *, NOT (last_name IS NOT NULL AND income > 0 AND snapshot_date IS NOT NULL) AS is_quarantined
FROM (
  SELECT trim(customer_id, ' ') AS customer_id,
         ({_ws_tokens('first_name', "('mr', 'mrs', 'mr.', 'mrs.')")})[1] AS first_name,
         ({_ws_tokens('last_name', "('md', 'phd', 'dds')")})[-1] AS last_name,
         lower(trim(email, ' ')) AS email,
         CASE WHEN len(string_split(trim(address, ' '), ',')) >= 3 THEN
           {_TITLE.format(c="string_split(trim(address, ' '), ',')[1]")} || ',' ||
           {_TITLE.format(c="string_split(trim(address, ' '), ',')[2]")} || ',' ||
           upper(string_split(trim(address, ' '), ',')[3]) END AS address,
         {_f(_INT, 'income')} AS income, {_PATH_DATE} AS snapshot_date,
         {_map_array('preferences', 'contact_methods')} AS contact_methods,
         trim({_prefs('preferred_language')}, ' ') AS preferred_language,
         {_BOOL.format(c=_prefs('newsletter_opt_in'))} AS newsletter_opt_in
  FROM customer_feed
)
"""

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "address", "income", "snapshot_date",
    "contact_methods", "preferred_language", "newsletter_opt_in",
]
CUSTOMERS_HISTORY_SQL = _scd2(
    f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM ({CUSTOMERS_FLAGGED_SQL}) WHERE is_quarantined = FALSE",
    "customer_id",
    CUSTOMER_COLUMNS,
)

_CUSTOMER_CTES = f"""
WITH customers_h AS ({CUSTOMERS_HISTORY_SQL}),
     policies_h AS ({POLICIES_HISTORY_SQL}),
     premium_f AS ({PREMIUM_FACT_SQL}),
     claims_f AS ({CLAIMS_FACT_SQL})
"""

_INCOME = """
SELECT first_name, last_name, email, address, income,
       CASE WHEN income < 250000 THEN 'low' WHEN income < 1000000 THEN 'medium' ELSE 'high' END AS income_level
FROM (SELECT first_name, last_name, email, address, CAST(sum({income}) AS BIGINT) AS income
      FROM customers_h WHERE __END_AT IS NULL GROUP BY first_name, last_name, email, address)
"""

_HOLDERS = """
SELECT c.customer_id, c.first_name, c.last_name, round(sum(f.premium_amount), 2) AS paid_premium
FROM premium_f f JOIN policies_h p ON f.policy_id = p.policy_id AND p.__START_AT <= f.snapshot_date
     AND f.snapshot_date <= coalesce(p.__END_AT, DATE '2400-01-01')
LEFT JOIN (SELECT * FROM customers_h WHERE __END_AT IS NULL) c ON p.customer_id = c.customer_id
{where}
GROUP BY c.customer_id, c.first_name, c.last_name
"""

ORACLE_SQL.update(
    {
        "customers_flagged": CUSTOMERS_FLAGGED_SQL,
        "customers_quarantine": f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM ({CUSTOMERS_FLAGGED_SQL}) WHERE is_quarantined = TRUE",
        "silver_customers_history": CUSTOMERS_HISTORY_SQL,
        "customer_income_distribution": _CUSTOMER_CTES + _INCOME.format(income="income"),
        "income_distribution_as_non_member": _CUSTOMER_CTES + _INCOME.format(income="-1"),
        "governed_customers_non_member": _CUSTOMER_CTES
        + """
        SELECT customer_id, first_name, last_name, email, address, CAST(-1 AS INTEGER) AS income, snapshot_date,
               contact_methods, preferred_language, newsletter_opt_in, __START_AT, __END_AT
        FROM customers_h
        """,
        "top_customers_by_premium": _CUSTOMER_CTES + _HOLDERS.format(where=""),
        "top_customers_paid_top_k": _CUSTOMER_CTES
        + "SELECT *, CAST(row_number() OVER (ORDER BY paid_premium DESC NULLS LAST, customer_id) AS INTEGER) AS rank FROM ("
        + _HOLDERS.format(where="WHERE f.paid_flag")
        + ") WHERE customer_id IS NOT NULL ORDER BY rank LIMIT 10",
        "customer_policy_summary": _CUSTOMER_CTES
        + """
        , cp AS (SELECT DISTINCT customer_id, policy_id FROM policies_h
                 WHERE __END_AT IS NULL AND customer_id IS NOT NULL AND policy_id IS NOT NULL),
        pp AS (SELECT cp.customer_id, round(sum(f.premium_amount), 2) AS paid_premium
               FROM cp JOIN premium_f f ON cp.policy_id = f.policy_id WHERE f.paid_flag GROUP BY cp.customer_id),
        cc AS (SELECT cp.customer_id, count(*) AS claims, CAST(sum(f.amount) AS BIGINT) AS claim_amount
               FROM cp JOIN claims_f f ON cp.policy_id = f.policy_id GROUP BY cp.customer_id),
        np AS (SELECT customer_id, count(*) AS policies FROM cp GROUP BY customer_id)
        SELECT c.customer_id, c.first_name, c.last_name, coalesce(np.policies, 0) AS policies, pp.paid_premium,
               coalesce(cc.claims, 0) AS claims, cc.claim_amount
        FROM (SELECT * FROM customers_h WHERE __END_AT IS NULL) c
        LEFT JOIN np ON c.customer_id = np.customer_id LEFT JOIN pp ON c.customer_id = pp.customer_id
        LEFT JOIN cc ON c.customer_id = cc.customer_id
        """,
    }
)


# -- quality dashboards, reports and other analytics ---------------------------
_RULE_CHECKS = {
    "customers": (CUSTOMERS_FLAGGED_SQL, [
        ("valid_last_name", "last_name IS NOT NULL"), ("valid_income", "income > 0"),
        ("valid_snapshot_date", "snapshot_date IS NOT NULL")]),
    "agents": (AGENTS_FLAGGED_SQL, [
        ("valid_last_name", "last_name IS NOT NULL"), ("valid_region", "region IS NOT NULL"),
        ("valid_snapshot_date", "snapshot_date IS NOT NULL")]),
    "policies": (POLICIES_FLAGGED_SQL, [
        ("valid_policy_id", "policy_id IS NOT NULL"), ("valid_agent_id", "agent_id IS NOT NULL"),
        ("valid_customer_id", "customer_id IS NOT NULL"), ("valid_product_id", "product_id IS NOT NULL"),
        ("valid_snapshot", "snapshot_date IS NOT NULL"), ("positive_premium", "premium > 0")]),
    "claims": (CLAIMS_FLAGGED_SQL, [
        ("valid_claim_id", "claim_id IS NOT NULL"), ("valid_policy_id", "policy_id IS NOT NULL"),
        ("valid_agent_id", "agent_id IS NOT NULL"), ("positive_amount", "amount > 0"),
        ("valid_claim_date", "claim_date IS NOT NULL")]),
    "premium": (PREMIUM_ROUTED_SQL, [
        ("valid_premium_txn_id", "premium_txn_id IS NOT NULL"), ("valid_policy_id", "policy_id IS NOT NULL"),
        ("valid_agent_id", "agent_id IS NOT NULL"), ("positive_premium_amount", "premium_amount > 0"),
        ("valid_due_date", "due_date IS NOT NULL"), ("valid_paid_flag", "paid_flag IS NOT NULL"),
        ("valid_payment_date", "paid_flag = FALSE OR (paid_flag = TRUE AND payment_date IS NOT NULL)"),
        ("valid_snap_date", "snapshot_date IS NOT NULL")]),
}

_METRICS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{name}' AS expectation_name, count_if(coalesce(({pred}), FALSE)) AS passed, "
    f"count_if(NOT coalesce(({pred}), FALSE)) AS failed FROM ({sql})"
    for t, (sql, rules) in _RULE_CHECKS.items()
    for name, pred in rules
)

_VALIDATION = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count_if(ok IS TRUE) AS good, count_if(ok IS FALSE) AS bad, "
    f"count_if(ok IS NULL) AS unrouted FROM (SELECT {' AND '.join('(' + p + ')' for _, p in rules)} AS ok FROM ({sql}))"
    for t, (sql, rules) in _RULE_CHECKS.items()
)

_UNROUTED = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count_if(is_quarantined IS NULL) AS lost, "
    + (
        "(SELECT count_if(claim_id IS NULL) FROM claim_feed)" if t == "claims"
        else "(SELECT count_if(premium_txn_id IS NULL) FROM premium_feed)" if t == "premium"
        else "0"
    )
    + f" AS dropped_null_key FROM ({sql})"
    for t, (sql, _) in _RULE_CHECKS.items()
)

_UPSERT = f"""
SELECT {PREMIUM_COLS}, source_file FROM ({PREMIUM_ROUTED_SQL}) WHERE is_quarantined = FALSE
QUALIFY row_number() OVER (PARTITION BY premium_txn_id ORDER BY file_mtime DESC, source_file DESC, policy_id DESC NULLS LAST,
  due_date DESC NULLS LAST, premium_amount DESC NULLS LAST, paid_flag DESC NULLS LAST, payment_date DESC NULLS LAST,
  snapshot_date DESC NULLS LAST, agent_id DESC NULLS LAST) = 1
"""

_FLAGGED_PAYMENTS = """
, c AS (SELECT agent_id, payment_date, count(*) AS n FROM premium_f WHERE paid_flag AND payment_date IS NOT NULL GROUP BY ALL),
d AS (SELECT payment_date, avg(n) AS day_avg FROM c GROUP BY ALL),
by_count AS (SELECT c.agent_id FROM c JOIN d ON c.payment_date = d.payment_date GROUP BY c.agent_id, d.day_avg
             HAVING sum(c.n) > 2 * d.day_avg),
v AS (SELECT agent_id, count(*) AS n FROM premium_f WHERE paid_flag GROUP BY ALL),
ranked AS (SELECT n, row_number() OVER (ORDER BY n) AS rk, count(*) OVER () AS total FROM v),
p95 AS (SELECT n AS p FROM ranked WHERE rk = greatest(1, CAST(ceil(0.95 * total - 1e-9) AS BIGINT))),
flags AS (SELECT agent_id, 'neobvykly pocet plateb' AS flag FROM by_count
          UNION SELECT v.agent_id, 'vyssi objem prijatych platieb' FROM v, p95 WHERE v.n > p95.p)
SELECT DISTINCT f.agent_id, a.first_name, a.last_name, f.flag AS payment_red_flag
FROM flags f LEFT JOIN agents_h a ON f.agent_id = a.agent_id
"""

_TIERS = """
, perf AS ({perf}), r AS (SELECT total_premium, row_number() OVER (ORDER BY total_premium) AS rk, count(*) OVER () AS n
                          FROM perf WHERE total_premium IS NOT NULL),
q AS (SELECT max(CASE WHEN rk = greatest(1, CAST(ceil(0.25 * n - 1e-9) AS BIGINT)) THEN total_premium END) AS q1,
             max(CASE WHEN rk = greatest(1, CAST(ceil(0.50 * n - 1e-9) AS BIGINT)) THEN total_premium END) AS q2,
             max(CASE WHEN rk = greatest(1, CAST(ceil(0.75 * n - 1e-9) AS BIGINT)) THEN total_premium END) AS q3 FROM r)
SELECT CASE WHEN total_premium <= q1 THEN 'Low' WHEN total_premium <= q2 THEN 'Medium'
            WHEN total_premium <= q3 THEN 'High' ELSE 'Very High' END AS premium_tier, count(*) AS num_agents
FROM perf, q WHERE total_premium IS NOT NULL GROUP BY ALL
"""

ORACLE_SQL.update(
    {
        "expectation_metrics": _METRICS,
        "rule_catalogue_validation": _VALIDATION,
        "unrouted_rows": _UNROUTED,
        "premium_upsert_latest": _UPSERT,
        "unpaid_premium_by_agent": f"""
            SELECT agent_id, count(*) AS open_items, round(sum(premium_amount), 2) AS open_amount, min(due_date) AS oldest_due_date
            FROM ({_UPSERT}) WHERE paid_flag = FALSE AND due_date < DATE '2024-07-01' GROUP BY agent_id
        """,
        "agents_with_flagged_payments": _GOLD_CTES + _FLAGGED_PAYMENTS,
        "agents_by_premium_tier": _GOLD_CTES + _TIERS.format(perf=_PERFORMANCE.format(agents="agents_h")),
        "top_agents": _GOLD_CTES
        + "SELECT agent_id, first_name, last_name, total_premium, CAST(row_number() OVER (ORDER BY total_premium DESC NULLS LAST, "
        "agent_id NULLS LAST, first_name NULLS LAST, last_name NULLS LAST) AS INTEGER) AS rank FROM ("
        + _PERFORMANCE.format(agents="agents_h")
        + ") ORDER BY rank LIMIT 5",
        "customers_by_income_level": _CUSTOMER_CTES
        + "SELECT income_level, count(*) AS num_customers FROM (" + _INCOME.format(income="income") + ") GROUP BY income_level",
        "dimension_change_counts": f"""
            WITH h AS (
              SELECT 'agents' AS dimension, agent_id AS k, __START_AT, __END_AT FROM ({AGENTS_HISTORY_SQL})
              UNION ALL SELECT 'customers', customer_id, __START_AT, __END_AT FROM ({CUSTOMERS_HISTORY_SQL})
              UNION ALL SELECT 'policies', policy_id, __START_AT, __END_AT FROM ({POLICIES_HISTORY_SQL})
            ), f AS (SELECT *, __START_AT = min(__START_AT) OVER (PARTITION BY dimension, k) AS is_new FROM h)
            SELECT dimension, __START_AT AS start_date, count_if(is_new) AS new_keys, count_if(NOT is_new) AS changed_keys,
                   count_if(__END_AT IS NULL) AS open_versions
            FROM f GROUP BY dimension, __START_AT
        """,
        "config_tables_load": """
            SELECT r.table_name, r.layer, r.type, r.keys, r.scd_type, coalesce(n.n, 0) AS n_rules
            FROM table_registry r LEFT JOIN (
              SELECT CASE table_name WHEN 'customers' THEN 'dim_customers' WHEN 'agents' THEN 'dim_agents'
                     WHEN 'policies' THEN 'dim_policies' WHEN 'claims' THEN 'fact_claims'
                     WHEN 'premium' THEN 'fact_premium_transactions' END AS t, count(*) AS n
              FROM quality_rules GROUP BY ALL) n ON r.table_name = n.t
        """,
    }
)


ORACLE_SQL.update(
    {
        "premium_collection_rate": _GOLD_CTES
        + f""", u AS ({_UPSERT}), t AS (
          SELECT a.region, CAST(date_trunc('month', u.snapshot_date) AS DATE) AS billing_month, count(*) AS billed_items,
                 round(sum(u.premium_amount), 2) AS billed_amount, count_if(u.paid_flag) AS paid_items,
                 round(sum(CASE WHEN u.paid_flag THEN u.premium_amount END), 2) AS paid_amount
          FROM u JOIN agents_h a ON u.agent_id = a.agent_id AND a.__START_AT <= u.snapshot_date
               AND (a.__END_AT IS NULL OR u.snapshot_date < a.__END_AT)
          GROUP BY ALL)
        SELECT *, CASE WHEN billed_amount = 0 THEN NULL
                       ELSE CAST((2 * CAST(round(paid_amount * 100) AS HUGEINT) * 10000 + CAST(round(billed_amount * 100) AS HUGEINT))
                                 // (2 * CAST(round(billed_amount * 100) AS HUGEINT)) AS DOUBLE) / 10000 END AS collection_rate
        FROM t
        """,
        "policy_lapse_report": _GOLD_CTES
        + f""", g AS (SELECT policy_id, snapshot_date FROM ({POLICIES_FLAGGED_SQL})
                   WHERE is_quarantined = FALSE AND snapshot_date IS NOT NULL),
        ls AS (SELECT policy_id, max(snapshot_date) AS last_seen FROM g GROUP BY policy_id),
        nd AS (SELECT snapshot_date AS last_seen, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS lapse_date
               FROM (SELECT DISTINCT snapshot_date FROM g)),
        cur AS (SELECT policy_id, product_id, agent_id FROM policies_h WHERE __END_AT IS NULL)
        SELECT nd.lapse_date, cur.product_id, cur.agent_id, count(*) AS lapsed_policies
        FROM ls JOIN nd ON ls.last_seen = nd.last_seen LEFT JOIN cur ON ls.policy_id = cur.policy_id
        WHERE nd.lapse_date IS NOT NULL GROUP BY ALL
        """,
    }
)


ORACLE_SQL["claim_frequency_by_product"] = _GOLD_CTES + """
, cur AS (SELECT policy_id, product_id FROM policies_h WHERE __END_AT IS NULL AND policy_id IS NOT NULL),
base AS (SELECT product_id, count(DISTINCT policy_id) AS current_policies FROM cur GROUP BY product_id),
c AS (SELECT cur.product_id, CAST(date_trunc('month', f.claim_date) AS DATE) AS month, count(*) AS claims
      FROM claims_f f JOIN cur ON f.policy_id = cur.policy_id WHERE f.claim_date IS NOT NULL GROUP BY ALL)
SELECT c.product_id, c.month, CAST(c.claims AS BIGINT) AS claims, CAST(base.current_policies AS BIGINT) AS current_policies,
       CAST((2 * c.claims * 1000 * 100 + base.current_policies) // (2 * base.current_policies) AS DOUBLE) / 100 AS claims_per_1000
FROM c JOIN base ON c.product_id = base.product_id
"""
