"""Reference SQL (DuckDB dialect) stating what many of the jobs return, over the feed
tables registered as views under their own names (cust_feed, txn_feed, cust_master,
landing_files, load_log). Tests compare the Spark jobs with it.

The SQL decodes the feeds on its own, with the same rules the column expressions in
``landfall.functions.records`` implement, so a mistake on either side shows up as a
difference.
"""

from __future__ import annotations

# Characters trimmed by normalisation: space, tab, carriage return.
_TRIM = "' ' || chr(9) || chr(13)"
_INT_TEXT = r"'^([+-]?[0-9]+)\.?[0-9]*$'"
_FRACTION_TEXT = r"'^[+-]?\.[0-9]+$'"
_DEC_TEXT = r"'^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$'"


def _cell(i: int) -> str:
    return f"NULLIF(p[{i}], '\\N')"


def _txn_column(name: str, i: int) -> str:
    c = _cell(i)
    if name in ("txnno", "custno"):
        v = (f"CASE WHEN regexp_matches({c}, {_FRACTION_TEXT}) THEN 0 "
             f"ELSE TRY_CAST(NULLIF(regexp_extract({c}, {_INT_TEXT}, 1), '') AS INTEGER) END")
    elif name == "amount":
        v = f"CASE WHEN regexp_matches({c}, {_DEC_TEXT}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
    else:
        v = c
    return f"CASE WHEN line <> '' THEN {v} END AS {name}"


_TXN_NAMES = ["txnno", "txndate", "custno", "amount", "category", "product", "city", "state",
              "spendby"]

TYPED_TRANSACTIONS_CTE = (
    "txn_split AS (SELECT line_id, batch_dt, landed_at, line, string_split(line, ',') AS p "
    "FROM txn_feed), "
    "typed_txn AS (SELECT line_id, batch_dt, landed_at, "
    + ", ".join(_txn_column(n, i + 1) for i, n in enumerate(_TXN_NAMES))
    + " FROM txn_split)"
)


def _norm(c: str, lower: bool = False) -> str:
    v = f"NULLIF(trim({c}, {_TRIM}), '')"
    return f"lower({v})" if lower else v


_DATE = (
    "COALESCE("
    "CASE WHEN regexp_matches(d, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') "
    "THEN CAST(try_strptime(d, '%m-%d-%Y') AS DATE) END, "
    "CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
    "THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE) END)"
)

CURATED_CTE = TYPED_TRANSACTIONS_CTE + (
    ", latest_txn AS (SELECT * FROM typed_txn WHERE txnno IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY txnno ORDER BY landed_at DESC, line_id DESC) = 1), "
    "norm_txn AS (SELECT txnno, " + _norm("txndate") + " AS d, custno, amount, "
    + _norm("category", True) + " AS category, " + _norm("product") + " AS product, "
    + _norm("city") + " AS city, " + _norm("state", True) + " AS state, "
    + _norm("spendby", True) + " AS spendby, batch_dt FROM latest_txn), "
    "curated AS (SELECT txnno, " + _DATE + " AS txn_date, custno, amount, category, product, "
    "city, state, spendby, batch_dt FROM norm_txn)"
)

_UNQUOTE = ("NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
            "THEN substr(x, 2, length(x) - 2) ELSE x END, '')")


def _valid_int(v: str, t: str) -> str:
    return (f"({v} IS NULL OR (regexp_matches({v}, '^[+-]?[0-9]+$') "
            f"AND TRY_CAST({v} AS {t}) IS NOT NULL))")


TYPED_CUSTOMERS_CTE = (
    "cust_rec AS (SELECT line_id, file_name, delivered_at, line, "
    "CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END "
    "AS rec FROM cust_feed), "
    "cust_fields AS (SELECT *, regexp_extract_all(',' || rec, ',(\"[^\"]*\"[^,]*|[^,]*)', 1) AS raw "
    "FROM cust_rec WHERE rec <> ''), "
    f"cust_vals AS (SELECT *, list_transform(raw, lambda x: {_UNQUOTE}) AS v FROM cust_fields), "
    "cust_checked AS (SELECT *, CASE WHEN len(raw) <> 5 THEN 'field_count' "
    f"WHEN NOT {_valid_int('v[1]', 'INTEGER')} THEN 'bad_id' "
    f"WHEN NOT {_valid_int('v[4]', 'SMALLINT')} THEN 'bad_age' END AS reason FROM cust_vals), "
    "typed_cust AS (SELECT line_id, file_name, delivered_at, TRY_CAST(v[1] AS INTEGER) AS id, "
    "v[2] AS custfname, v[3] AS custlname, TRY_CAST(v[4] AS SMALLINT) AS custage, "
    "v[5] AS custprofession FROM cust_checked WHERE reason IS NULL)"
)

SNAPSHOT_CTE = TYPED_CUSTOMERS_CTE + (
    ", master_v AS (SELECT CAST(id AS INTEGER) AS id, custfname, custlname, custage, "
    "custprofession FROM cust_master WHERE id IS NOT NULL QUALIFY row_number() OVER ("
    "PARTITION BY id ORDER BY custfname NULLS FIRST, custlname NULLS FIRST, "
    "custprofession NULLS FIRST, custage NULLS FIRST) = 1), "
    "delivered_v AS (SELECT * FROM typed_cust WHERE id IS NOT NULL "
    "AND regexp_matches(file_name, '^custs(_[0-9]{6})?$') QUALIFY row_number() OVER ("
    "PARTITION BY id ORDER BY delivered_at DESC, line_id DESC) = 1), "
    "snapshot AS (SELECT COALESCE(d.id, m.id) AS id, "
    "CASE WHEN d.id IS NOT NULL THEN d.custfname ELSE m.custfname END AS custfname, "
    "CASE WHEN d.id IS NOT NULL THEN d.custlname ELSE m.custlname END AS custlname, "
    "CASE WHEN d.id IS NOT NULL THEN d.custage ELSE m.custage END AS custage, "
    "CASE WHEN d.id IS NOT NULL THEN d.custprofession ELSE m.custprofession END "
    "AS custprofession, CASE WHEN d.id IS NOT NULL THEN d.file_name ELSE 'master' END AS source "
    "FROM delivered_v d FULL OUTER JOIN master_v m ON d.id = m.id)"
)

CUSTOMER_TYPED_PARSE_SQL = (
    "WITH " + TYPED_CUSTOMERS_CTE + " SELECT line_id, file_name, id, custfname, custlname, "
    "custage, custprofession FROM typed_cust")

CUSTOMER_MALFORMED_QUARANTINE_SQL = (
    "WITH " + TYPED_CUSTOMERS_CTE + " SELECT line_id, file_name, line, "
    "CAST(len(raw) AS INTEGER) AS field_count, reason FROM cust_checked WHERE reason IS NOT NULL")

CUSTOMER_RAW_SPLIT_SQL = (
    "WITH " + TYPED_CUSTOMERS_CTE + " SELECT line_id, file_name, v[1] AS _c0, v[2] AS _c1, "
    "v[3] AS _c2, v[4] AS _c3, v[5] AS _c4 FROM cust_vals")

TRANSACTION_TEXT_PARSE_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + " SELECT * FROM typed_txn"

TRANSACTIONS_CURATED_SQL = "WITH " + CURATED_CTE + " SELECT * FROM curated"

CUSTOMER_LATEST_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + " SELECT * FROM snapshot"

DAILY_KPI_REPORT_SQL = "WITH " + CURATED_CTE + """
SELECT txn_date, count(*) AS txns, count(DISTINCT custno) AS customers,
       sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE amount < 0) AS refunds,
       (count(*) FILTER (WHERE spendby = 'cash'))::DOUBLE / count(*) AS cash_share
FROM curated WHERE txn_date IS NOT NULL GROUP BY txn_date"""

SPEND_BY_CUSTOMER_SQL = "WITH " + CURATED_CTE + """
SELECT custno, count(*) AS txns, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       min(txn_date) AS first_date, max(txn_date) AS last_date
FROM curated WHERE custno IS NOT NULL GROUP BY custno"""

SPEND_BY_CATEGORY_DAILY_SQL = "WITH " + CURATED_CTE + """
SELECT txn_date, category, count(*) AS txns, sum(amount) AS total_amount,
       count(DISTINCT custno) AS customers
FROM curated WHERE txn_date IS NOT NULL GROUP BY txn_date, category"""

SPEND_BY_STATE_CITY_SQL = "WITH " + CURATED_CTE + """
SELECT state, city, count(*) AS txns, sum(amount) AS total_amount,
       count(DISTINCT custno) AS customers FROM curated GROUP BY state, city"""

SPEND_CHANNEL_MIX_SQL = "WITH " + CURATED_CTE + """
, g AS (SELECT strftime(txn_date, '%Y-%m') AS month, spendby, count(*) AS txns,
               sum(amount) AS total_amount
        FROM curated WHERE txn_date IS NOT NULL GROUP BY 1, 2)
SELECT month, spendby, txns, total_amount,
       txns::DOUBLE / sum(txns) OVER (PARTITION BY month) AS txn_share FROM g"""

MONTHLY_SPENDBY_PIVOT_SQL = "WITH " + CURATED_CTE + """
SELECT strftime(txn_date, '%Y-%m') AS month, count(*) AS txns,
       sum(amount) FILTER (WHERE spendby = 'cash') AS cash_amount,
       sum(amount) FILTER (WHERE spendby = 'credit') AS credit_amount,
       sum(amount) FILTER (WHERE spendby IS NULL OR spendby NOT IN ('cash', 'credit'))
         AS other_amount
FROM curated WHERE txn_date IS NOT NULL GROUP BY 1"""

REFUNDS_BY_CATEGORY_SQL = "WITH " + CURATED_CTE + """
SELECT category, count(*) AS txns, count(*) FILTER (WHERE amount < 0) AS refunds,
       COALESCE(sum(-amount) FILTER (WHERE amount < 0), 0.0) AS refund_amount,
       (count(*) FILTER (WHERE amount < 0))::DOUBLE / count(*) AS refund_share
FROM curated GROUP BY category"""

CATEGORY_STATE_ROLLUP_SQL = "WITH " + CURATED_CTE + """
SELECT 'detail' AS level, state, category, count(*) AS txns, sum(amount) AS total_amount
FROM curated GROUP BY state, category
UNION ALL
SELECT 'state', state, NULL, count(*), sum(amount) FROM curated GROUP BY state
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(amount) FROM curated"""

TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + CURATED_CTE + """
, g AS (SELECT category, product, count(*) AS txns, sum(amount) AS total_amount
        FROM curated WHERE category IS NOT NULL AND product IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY txns DESC,
        total_amount DESC NULLS LAST, product ASC) AS INTEGER) AS rank FROM g)
SELECT category, rank, product, txns, total_amount FROM r WHERE rank <= 5"""

HEAVY_CUSTOMERS_SQL = "WITH " + CURATED_CTE + """
, n AS (SELECT count(*) AS n FROM curated)
SELECT custno, count(*) AS txns, count(*)::DOUBLE / max(n.n) AS share
FROM curated, n WHERE custno IS NOT NULL GROUP BY custno
HAVING count(*) >= 0.01 * max(n.n)"""

LATE_TRANSACTIONS_SQL = "WITH " + CURATED_CTE + """
SELECT txnno, txn_date, batch_dt,
       CAST(date_diff('day', txn_date, CAST(batch_dt AS DATE)) AS INTEGER) AS days_late, amount
FROM curated WHERE txn_date IS NOT NULL
  AND date_diff('day', txn_date, CAST(batch_dt AS DATE)) >= 2"""

NEW_VS_RETURNING_DAILY_SQL = "WITH " + CURATED_CTE + """
, d AS (SELECT DISTINCT custno, txn_date FROM curated
        WHERE custno IS NOT NULL AND txn_date IS NOT NULL),
f AS (SELECT custno, min(txn_date) AS first FROM d GROUP BY custno)
SELECT d.txn_date, count(*) AS customers,
       count(*) FILTER (WHERE d.txn_date = f.first) AS new_customers,
       count(*) - count(*) FILTER (WHERE d.txn_date = f.first) AS returning_customers
FROM d JOIN f USING (custno) GROUP BY d.txn_date"""

PURCHASE_GAPS_SQL = "WITH " + CURATED_CTE + """
, d AS (SELECT DISTINCT custno, txn_date FROM curated
        WHERE custno IS NOT NULL AND txn_date IS NOT NULL)
SELECT custno, txn_date, lag(txn_date) OVER w AS prev_date,
       CAST(date_diff('day', lag(txn_date) OVER w, txn_date) AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY custno ORDER BY txn_date)"""

RUNNING_SPEND_PER_CUSTOMER_SQL = "WITH " + CURATED_CTE + """
SELECT custno, txnno, txn_date, amount,
       row_number() OVER w AS txn_seq, sum(amount) OVER w AS running_total
FROM curated WHERE custno IS NOT NULL AND txn_date IS NOT NULL
WINDOW w AS (PARTITION BY custno ORDER BY txn_date, txnno
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CUSTOMER_RANK_IN_STATE_SQL = "WITH " + CURATED_CTE + """
, g AS (SELECT state, custno, round(sum(amount), 2) AS total_amount FROM curated
        WHERE state IS NOT NULL AND custno IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2)
SELECT state, custno, total_amount,
       CAST(rank() OVER (PARTITION BY state ORDER BY total_amount DESC) AS INTEGER) AS state_rank
FROM g"""

MONTHLY_COHORT_RETENTION_SQL = "WITH " + CURATED_CTE + """
, m AS (SELECT DISTINCT custno, date_trunc('month', txn_date) AS m FROM curated
        WHERE custno IS NOT NULL AND txn_date IS NOT NULL),
c AS (SELECT custno, min(m) AS cm FROM m GROUP BY custno),
s AS (SELECT cm, count(*) AS cohort_size FROM c GROUP BY cm),
a AS (SELECT c.cm, CAST(date_diff('month', c.cm, m.m) AS INTEGER) AS month_offset,
             count(*) AS active_customers FROM m JOIN c USING (custno) GROUP BY 1, 2)
SELECT strftime(a.cm, '%Y-%m') AS cohort_month, month_offset, cohort_size, active_customers,
       active_customers::DOUBLE / cohort_size AS retention FROM a JOIN s USING (cm)"""

DAILY_SPEND_MOVING_AVERAGE_SQL = "WITH " + CURATED_CTE + """
, c AS (SELECT * FROM curated WHERE txn_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))
                     AS DATE) AS txn_date FROM c),
g AS (SELECT txn_date, count(*) AS txns, COALESCE(sum(amount), 0.0) AS total_amount
      FROM c GROUP BY txn_date),
f AS (SELECT days.txn_date, COALESCE(g.txns, 0) AS txns,
             COALESCE(g.total_amount, 0.0) AS total_amount FROM days LEFT JOIN g USING (txn_date))
SELECT txn_date, txns, total_amount,
       avg(total_amount) OVER (ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7
FROM f"""

AMOUNT_OUTLIERS_SQL = "WITH " + CURATED_CTE + """
, t AS (SELECT * FROM curated WHERE category IS NOT NULL AND amount IS NOT NULL),
med AS (SELECT category, median(amount) AS median_amount FROM t GROUP BY category),
dev AS (SELECT t.*, med.median_amount, abs(t.amount - med.median_amount) AS dev
        FROM t JOIN med USING (category)),
mad AS (SELECT category, median(dev) AS mad FROM dev GROUP BY category)
SELECT txnno, category, amount, median_amount, mad, dev / mad AS score
FROM dev JOIN mad USING (category) WHERE mad > 0 AND dev > 5 * mad"""

ORPHAN_TRANSACTIONS_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
SELECT txnno, custno, amount, batch_dt,
       CASE WHEN custno IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM curated WHERE custno IS NULL OR custno NOT IN (SELECT id FROM snapshot)"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
SELECT id, custfname, custlname, custage, custprofession FROM snapshot
WHERE id NOT IN (SELECT custno FROM curated WHERE custno IS NOT NULL)"""

CUSTOMER_TRANSACTION_ENRICH_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
SELECT c.txnno, c.txn_date, c.custno, c.amount, c.category, s.custfname, s.custlname,
       s.custage, s.custprofession, s.id IS NOT NULL AS customer_known
FROM curated c LEFT JOIN snapshot s ON c.custno = s.id"""

SPEND_BY_AGE_BAND_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
SELECT CAST(floor(s.custage / 10) * 10 AS INTEGER) AS age_band, count(*) AS txns,
       sum(c.amount) AS total_amount, count(DISTINCT c.custno) AS customers
FROM curated c LEFT JOIN snapshot s ON c.custno = s.id GROUP BY 1"""

SPEND_BY_PROFESSION_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
SELECT s.custprofession AS profession, count(*) AS txns, sum(c.amount) AS total_amount,
       count(DISTINCT c.custno) AS customers
FROM curated c LEFT JOIN snapshot s ON c.custno = s.id GROUP BY 1"""

CUSTOMER_LIFETIME_SUMMARY_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
, per AS (SELECT custno, count(*) AS txns, sum(amount) AS total_amount,
                 min(txn_date) AS first_date, max(txn_date) AS last_date
          FROM curated WHERE custno IS NOT NULL GROUP BY custno),
cat AS (SELECT custno, category, count(*) AS n FROM curated
        WHERE custno IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
top AS (SELECT custno, category AS top_category FROM cat
        QUALIFY row_number() OVER (PARTITION BY custno ORDER BY n DESC, category) = 1)
SELECT s.id, s.custfname, s.custlname, s.custage, s.custprofession,
       COALESCE(per.txns, 0) AS txns, per.total_amount, per.first_date, per.last_date,
       top.top_category
FROM snapshot s LEFT JOIN per ON per.custno = s.id LEFT JOIN top ON top.custno = s.id"""

TOP_CUSTOMERS_BY_SPEND_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
, s AS (SELECT custno, count(*) AS txns, sum(amount) AS total_amount FROM curated
        WHERE custno IS NOT NULL GROUP BY custno HAVING sum(amount) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY round(total_amount, 2) DESC, custno)
                     AS INTEGER) AS rank FROM s)
SELECT r.rank, r.custno, r.total_amount, r.txns, snapshot.custfname, snapshot.custlname
FROM r LEFT JOIN snapshot ON snapshot.id = r.custno WHERE r.rank <= 10"""

TRANSACTION_DUPLICATE_LINES_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT batch_dt) AS batches,
       min(batch_dt) AS first_batch_dt, max(batch_dt) AS last_batch_dt,
       min(line_id) AS first_line_id
FROM txn_feed WHERE line <> '' GROUP BY line HAVING count(*) >= 2"""

BATCH_LANDING_LAG_SQL = """
SELECT batch_dt, count(*) AS lines, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(*) FILTER (WHERE landed_at >= CAST(CAST(batch_dt AS DATE) + 2 AS TIMESTAMP))
         AS late_lines
FROM txn_feed GROUP BY batch_dt"""

DAILY_VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT batch_dt, count(*) AS lines FROM txn_feed GROUP BY batch_dt),
b AS (SELECT *, avg(lines) OVER (ORDER BY batch_dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
              AS baseline FROM c)
SELECT batch_dt, lines, baseline, lines / baseline AS ratio,
       COALESCE(lines / baseline < 0.5 OR lines / baseline > 1.5, false) AS flagged FROM b"""

DELIVERY_ROW_COUNTS_SQL = r"""
SELECT 'customers' AS feed, file_name AS name, count(*) AS lines,
       count(*) FILTER (WHERE line <> '' AND line <> chr(13)) AS nonempty,
       count(DISTINCT line) AS distinct_lines FROM cust_feed GROUP BY file_name
UNION ALL
SELECT 'transactions', batch_dt, count(*),
       count(*) FILTER (WHERE line <> '' AND line <> chr(13)),
       count(DISTINCT line) FROM txn_feed GROUP BY batch_dt"""

LANDING_DECOYS_SQL = """
SELECT object_id, path, name, size_bytes, modified_at,
       CASE WHEN ends_with(name, '.tmp') THEN 'tmp_upload'
            WHEN starts_with(name, 'custs_') THEN 'wrong_date_format' ELSE 'other' END AS reason
FROM landing_files WHERE area = 'inbound'
  AND NOT (name = 'custs' OR regexp_matches(name, '^custs_[0-9]{6}$'))"""

DATED_FILE_ARRIVAL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS run_date,
                     'custs_' || strftime(CAST(d AS DATE), '%m%d%y') AS expected_name
              FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
arr AS (SELECT name, is_dir, modified_at FROM landing_files WHERE area = 'inbound'
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at DESC, object_id DESC) = 1),
lc AS (SELECT file_name, count(*) AS n FROM cust_feed GROUP BY file_name)
SELECT days.run_date, days.expected_name, arr.name IS NOT NULL AS arrived, arr.is_dir,
       arr.modified_at AS arrived_at, COALESCE(lc.n, 0) AS line_count
FROM days LEFT JOIN arr ON arr.name = days.expected_name
LEFT JOIN lc ON lc.file_name = days.expected_name"""

_LOG = "log AS (SELECT * FROM load_log QUALIFY row_number() OVER (PARTITION BY entry_id) = 1)"
_DONE = ("done AS (SELECT load_dt, bool_or(l AND i) AS done FROM ("
         "SELECT load_dt, run_id, bool_or(step = 'load' AND status = 'ok') AS l, "
         "bool_or(step = 'insert' AND status = 'ok') AS i FROM log GROUP BY 1, 2) GROUP BY 1)")

LOAD_RUN_SUMMARY_SQL = "WITH " + _LOG + ", " + _DONE + """
, last AS (SELECT load_dt, run_id AS last_run_id FROM log
           QUALIFY row_number() OVER (PARTITION BY load_dt ORDER BY logged_at DESC, run_id DESC) = 1),
runok AS (SELECT run_id, load_dt, bool_and(status = 'ok') AS ok FROM log GROUP BY 1, 2),
g AS (SELECT load_dt, count(DISTINCT run_id) AS runs,
             count(*) FILTER (WHERE status = 'error') AS failed_steps,
             min(logged_at) AS first_logged, max(logged_at) AS last_logged FROM log GROUP BY 1)
SELECT g.load_dt, runs, failed_steps, last.last_run_id,
       CASE WHEN runok.ok THEN 'ok' ELSE 'error' END AS last_status, done.done,
       first_logged, last_logged
FROM g JOIN last USING (load_dt) JOIN done USING (load_dt)
JOIN runok ON runok.run_id = last.last_run_id AND runok.load_dt = g.load_dt"""

MISSING_LOAD_DATES_SQL = "WITH " + _LOG + ", " + _DONE + """
, days AS (SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS load_dt
           FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d))
SELECT days.load_dt,
       days.load_dt IN (SELECT batch_dt FROM txn_feed) AS has_batch,
       days.load_dt IN (SELECT name FROM landing_files WHERE area = 'staging') AS has_folder,
       days.load_dt IN (SELECT load_dt FROM log) AS logged
FROM days LEFT JOIN done USING (load_dt) WHERE NOT COALESCE(done.done, false)"""

STALE_STAGING_APPENDS_SQL = "WITH " + _LOG + """
, s AS (SELECT run_id, step, status, load_dt, logged_at FROM log WHERE step IN ('load', 'insert')
        QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC, entry_id DESC) = 1)
SELECT l.run_id, l.load_dt, l.logged_at AS load_logged_at, i.logged_at AS insert_logged_at
FROM s l JOIN s i ON l.run_id = i.run_id AND l.step = 'load' AND i.step = 'insert'
WHERE l.status = 'error' AND i.status = 'ok'"""

MASTER_KEY_VIOLATIONS_SQL = """
SELECT 'null_id' AS kind, CAST(NULL AS BIGINT) AS id, count(*) AS n_rows,
       count(DISTINCT (id, custfname, custlname, custprofession, custage)) AS distinct_rows
FROM cust_master WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', id, count(*),
       count(DISTINCT (id, custfname, custlname, custprofession, custage))
FROM cust_master WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'null_first_name', id, count(*),
       count(DISTINCT (id, custfname, custlname, custprofession, custage))
FROM cust_master WHERE id IS NOT NULL GROUP BY id HAVING bool_or(custfname IS NULL)"""

PREVIEW_ROWS_SQL = """
SELECT * FROM cust_master ORDER BY id NULLS LAST, custfname NULLS LAST, custlname NULLS LAST,
         custprofession NULLS LAST, custage NULLS LAST LIMIT 10"""

DELIVERY_QUALITY_SUMMARY_SQL = "WITH " + TYPED_CUSTOMERS_CTE + """
, per AS (SELECT file_name, count(*) AS lines,
                 count(*) FILTER (WHERE (CASE WHEN ends_with(line, chr(13))
                   THEN substr(line, 1, length(line) - 1) ELSE line END) = '') AS blank
          FROM cust_feed GROUP BY file_name),
k AS (SELECT file_name, count(*) FILTER (WHERE reason IS NULL) AS kept,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
      FROM cust_checked GROUP BY file_name)
SELECT per.file_name, lines, blank, COALESCE(kept, 0) AS kept, COALESCE(rejected, 0) AS rejected,
       CASE WHEN lines - blank <> 0 THEN COALESCE(rejected, 0)::DOUBLE / (lines - blank) END
         AS reject_rate
FROM per LEFT JOIN k USING (file_name)"""

MASTER_EXTRACT_RECONCILIATION_SQL = "WITH " + TYPED_CUSTOMERS_CTE + """
, m AS (SELECT CAST(id AS INTEGER) AS id, custfname, custlname, custage, custprofession
        FROM cust_master WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY custfname NULLS FIRST, custlname NULLS FIRST, custprofession NULLS FIRST,
                 custage NULLS FIRST) = 1),
e AS (SELECT id, custfname, custlname, custage, custprofession FROM typed_cust
      WHERE file_name = 'custs' AND id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id
      ORDER BY custfname NULLS FIRST, custlname NULLS FIRST, custprofession NULLS FIRST,
               custage NULLS FIRST) = 1),
j AS (SELECT COALESCE(m.id, e.id) AS id,
             CASE WHEN e.id IS NULL THEN 'only_master' WHEN m.id IS NULL THEN 'only_extract'
                  WHEN m.custfname IS DISTINCT FROM e.custfname
                    OR m.custlname IS DISTINCT FROM e.custlname
                    OR m.custage IS DISTINCT FROM e.custage
                    OR m.custprofession IS DISTINCT FROM e.custprofession THEN 'different' END
               AS status, m.custage AS master_age, e.custage AS extract_age
      FROM m FULL OUTER JOIN e ON m.id = e.id)
SELECT * FROM j WHERE status IS NOT NULL"""


_HISTORY = ("history AS (SELECT txnno, txndate, custno, amount, category, product, city, state, "
            "spendby, batch_dt AS load_dt FROM typed_txn)")

TRANSACTIONS_HISTORY_REBUILD_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + ", " + _HISTORY + \
    " SELECT * FROM history"

HISTORY_DATE_RANGE_READ_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + ", " + _HISTORY + """
SELECT * FROM history
WHERE CAST(load_dt AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""


def _text(c: str, kind: str = "s") -> str:
    v = f"CAST({c} AS VARCHAR)" if kind != "s" else c
    return f"COALESCE({v}, '\\N')"


HISTORY_PARTITION_TEXT_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + """
SELECT concat_ws(',', """ + ", ".join(
    _text(c, "n" if c in ("txnno", "custno", "amount") else "s") for c in _TXN_NAMES) + """) AS text
FROM typed_txn WHERE batch_dt = '2024-03-05'"""

BATCH_RECONCILIATION_SQL = """
SELECT batch_dt AS load_dt, count(*) AS source_rows, count(*) AS target_rows, true AS matched
FROM txn_feed GROUP BY batch_dt"""

TRANSACTIONS_LOAD_RESUME_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + ", " + _HISTORY + ", " + \
    _LOG + ", " + _DONE + """
SELECT * FROM history WHERE load_dt NOT IN (SELECT load_dt FROM done WHERE done)"""

_EXTRACT = ("extract AS (SELECT id, custfname, custlname, custprofession, custage "
            "FROM typed_cust WHERE file_name = 'custs')")

AGE_PARTITION_INVENTORY_SQL = "WITH " + TYPED_CUSTOMERS_CTE + ", " + _EXTRACT + """
SELECT CASE WHEN custage IS NULL THEN 'custage=__HIVE_DEFAULT_PARTITION__'
            ELSE 'custage=' || CAST(custage AS VARCHAR) END AS partition_dir,
       custage, count(*) AS n_rows FROM extract GROUP BY custage"""

CUSTOMERS_BY_AGE_RANGE_SQL = "WITH " + TYPED_CUSTOMERS_CTE + ", " + _EXTRACT + """
SELECT * FROM extract WHERE custage BETWEEN 30 AND 39"""


def _json_field(c: str, numeric: bool = False) -> str:
    v = f"CAST({c} AS VARCHAR)" if numeric else f"to_json({c})"
    return f"CASE WHEN {c} IS NOT NULL THEN '\"{c}\":' || {v} END"


CUSTOMER_JSON_EXPORT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT id, '{' || concat_ws(',', """ + ", ".join([
    _json_field("id", True), _json_field("custfname"), _json_field("custlname"),
    _json_field("custprofession"), _json_field("custage", True)]) + """) || '}' AS json
FROM snapshot"""

CUSTOMER_UPSERT_MERGE_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT id, custfname, custlname, custprofession, custage FROM snapshot
UNION ALL
SELECT CAST(id AS INTEGER), custfname, custlname, custprofession, custage
FROM cust_master WHERE id IS NULL"""

_VERSIONS = (
    "versions AS (SELECT id, CAST(NULL AS TIMESTAMP) AS delivered_at, CAST(NULL AS BIGINT) "
    "AS line_id, CAST(NULL AS VARCHAR) AS file_name, custfname, custlname, custage, "
    "custprofession FROM master_v UNION ALL SELECT id, delivered_at, line_id, file_name, "
    "custfname, custlname, custage, custprofession FROM typed_cust WHERE id IS NOT NULL "
    "AND regexp_matches(file_name, '^custs(_[0-9]{6})?$'))")

CUSTOMER_SCD2_HISTORY_SQL = "WITH " + SNAPSHOT_CTE + ", " + _VERSIONS + """
, l AS (SELECT *, lag((custfname, custlname, custage, custprofession)) OVER w AS prev,
               row_number() OVER w AS pos
        FROM versions WINDOW w AS (PARTITION BY id ORDER BY delivered_at NULLS FIRST,
                                   line_id NULLS FIRST)),
o AS (SELECT * FROM l
      WHERE pos = 1 OR prev IS DISTINCT FROM (custfname, custlname, custage, custprofession))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, custfname, custlname, custage,
       custprofession, delivered_at AS valid_from, lead(delivered_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM o WINDOW w AS (PARTITION BY id ORDER BY delivered_at NULLS FIRST, line_id NULLS FIRST)"""

CUSTOMER_DELIVERY_DIFF_SQL = "WITH " + SNAPSHOT_CTE + ", " + _VERSIONS + """
, f AS (SELECT file_name, id, min((delivered_at, line_id)) AS first,
               arg_max((custfname, custlname, custage, custprofession), (delivered_at, line_id))
                 AS cur
        FROM versions WHERE file_name IS NOT NULL GROUP BY file_name, id),
p AS (SELECT f.file_name, f.id, f.cur,
             (SELECT arg_max((v.custfname, v.custlname, v.custage, v.custprofession),
                             (COALESCE(v.delivered_at, TIMESTAMP '0001-01-01'),
                              COALESCE(v.line_id, -1)))
              FROM versions v WHERE v.id = f.id AND (v.delivered_at IS NULL
                OR (v.delivered_at, v.line_id) < f.first)) AS prev,
             (SELECT count(*) FROM versions v WHERE v.id = f.id AND (v.delivered_at IS NULL
                OR (v.delivered_at, v.line_id) < f.first)) AS n_prev
      FROM f)
SELECT file_name, id,
       CASE WHEN n_prev = 0 THEN 'new'
            WHEN cur IS DISTINCT FROM prev THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN n_prev = 0 THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN cur[1] IS DISTINCT FROM prev[1] THEN 'custfname' END,
         CASE WHEN cur[2] IS DISTINCT FROM prev[2] THEN 'custlname' END,
         CASE WHEN cur[3] IS DISTINCT FROM prev[3] THEN 'custage' END,
         CASE WHEN cur[4] IS DISTINCT FROM prev[4] THEN 'custprofession' END],
         lambda x: x IS NOT NULL) END AS changed_fields
FROM p"""

CUSTOMER_DUPLICATE_CLUSTERS_SQL = "WITH " + SNAPSHOT_CTE + """
, k AS (SELECT id, replace(lower(trim(custfname, ' ')), 'ß', 'ss') || chr(0) ||
               replace(lower(trim(custlname, ' ')), 'ß', 'ss') AS nk, CAST(custage AS INTEGER) AS age
        FROM snapshot WHERE custfname IS NOT NULL AND custlname IS NOT NULL
          AND custage IS NOT NULL),
a AS (SELECT DISTINCT nk, age FROM k),
gap AS (SELECT nk, age, CASE WHEN age - lag(age) OVER (PARTITION BY nk ORDER BY age) <= 1
                             THEN 0 ELSE 1 END AS brk FROM a),
g AS (SELECT nk, age, sum(brk) OVER (PARTITION BY nk ORDER BY age
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM gap),
m AS (SELECT k.id, k.nk, g.island FROM k JOIN g USING (nk, age)),
c AS (SELECT nk, island, min(id) AS cluster_id, count(*) AS size FROM m GROUP BY 1, 2)
SELECT m.id, c.cluster_id, c.size FROM m JOIN c USING (nk, island) WHERE c.size >= 2"""


LATE_DELIVERIES_SQL = """
WITH f AS (SELECT file_name, min(delivered_at) AS first_delivered,
                  max(delivered_at) AS last_delivered, count(*) AS lines
           FROM cust_feed WHERE regexp_matches(file_name, '^custs_[0-9]{6}$') GROUP BY 1),
d AS (SELECT *, CAST(try_strptime(substr(file_name, 7, 4) || '20' || substr(file_name, 11, 2),
                                  '%m%d%Y') AS DATE) AS nominal_date FROM f)
SELECT file_name, nominal_date, first_delivered, last_delivered,
       CAST(date_diff('day', nominal_date, CAST(first_delivered AS DATE)) AS INTEGER) AS days_late,
       lines
FROM d WHERE nominal_date IS NOT NULL
  AND date_diff('day', nominal_date, CAST(first_delivered AS DATE)) > 0"""

TXNDATE_FORMAT_PROFILE_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + """
, k AS (SELECT batch_dt, txndate,
          CASE WHEN regexp_matches(txndate, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
               THEN CAST(try_strptime(txndate, '%m-%d-%Y') AS DATE) END AS us,
          CASE WHEN regexp_matches(txndate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
               THEN CAST(try_strptime(txndate, '%Y-%m-%d') AS DATE) END AS iso FROM typed_txn),
f AS (SELECT batch_dt, CASE WHEN txndate IS NULL THEN 'null' WHEN txndate = '' THEN 'empty'
                            WHEN us IS NOT NULL THEN 'MM-dd-yyyy'
                            WHEN iso IS NOT NULL THEN 'yyyy-MM-dd' ELSE 'other' END AS format,
             COALESCE(us, iso) AS d FROM k)
SELECT batch_dt, format, count(*) AS lines, min(d) AS min_date, max(d) AS max_date
FROM f GROUP BY 1, 2"""

TXNNO_CONFLICTS_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + """
SELECT txnno, count(DISTINCT (txndate, custno, amount, category, product, city, state, spendby))
         AS versions,
       count(*) AS lines, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       list_sort(list_distinct(list(amount) FILTER (WHERE amount IS NOT NULL))) AS amounts
FROM typed_txn WHERE txnno IS NOT NULL GROUP BY txnno
HAVING count(DISTINCT (txndate, custno, amount, category, product, city, state, spendby)) >= 2"""

VALUE_VARIANTS_REPORT_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + """
, v AS (SELECT 'category' AS column_name, category AS raw_value FROM typed_txn
        UNION ALL SELECT 'state', state FROM typed_txn
        UNION ALL SELECT 'spendby', spendby FROM typed_txn)
SELECT column_name, raw_value, lower(NULLIF(trim(raw_value, ' ' || chr(9) || chr(13)), ''))
         AS normalized, count(*) AS n_rows
FROM v WHERE raw_value IS NOT NULL GROUP BY 1, 2"""


def _profile(dataset: str, day: str, src: str, cols: list[tuple[str, bool]]) -> str:
    parts = []
    for c, is_str in cols:
        blank = (f"count(*) FILTER (WHERE regexp_matches({c}, '^[ ' || chr(9) || chr(13) || ']*$'))"
                 if is_str else "0")
        parts.append(f"SELECT '{dataset}' AS dataset, {day} AS day, '{c}' AS column_name, "
                     f"count(*) AS n_rows, count(*) - count({c}) AS nulls, {blank} AS blanks "
                     f"FROM {src} GROUP BY {day}")
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + ", " + TYPED_CUSTOMERS_CTE + " " + \
    _profile("transactions", "batch_dt", "typed_txn",
             [(c, c not in ("txnno", "custno", "amount")) for c in _TXN_NAMES]) + \
    " UNION ALL " + _profile("customers", "file_name", "typed_cust",
                             [("id", False), ("custfname", True), ("custlname", True),
                              ("custage", False), ("custprofession", True)])


CUSTOMER_AGE_DRIFT_SQL = "WITH " + SNAPSHOT_CTE + ", " + _VERSIONS + """
, l AS (SELECT *, lag(custage) OVER w AS prev_age,
               COALESCE(lag(file_name) OVER w, 'master') AS prev_source
        FROM versions WINDOW w AS (PARTITION BY id ORDER BY delivered_at NULLS FIRST,
                                   line_id NULLS FIRST))
SELECT id, file_name, line_id, delivered_at, prev_source, prev_age, custage AS new_age,
       CAST(custage - prev_age AS INTEGER) AS age_step,
       CASE WHEN custage < prev_age THEN 'decrease' ELSE 'jump' END AS kind
FROM l WHERE file_name IS NOT NULL AND custage IS NOT NULL AND prev_age IS NOT NULL
  AND (custage < prev_age OR custage - prev_age > 1)"""


SALES_FACT_BUILD_SQL = "WITH " + CURATED_CTE + ", history AS (" + CUSTOMER_SCD2_HISTORY_SQL + """)
SELECT t.txnno, any_value(t.txn_date) AS txn_date, any_value(t.custno) AS custno,
       any_value(t.amount) AS amount, any_value(t.category) AS category, max(h.version) AS version,
       arg_max([h.custage], h.version)[1] AS custage,
       arg_max([h.custprofession], h.version)[1] AS custprofession
FROM curated t LEFT JOIN history h ON h.id = t.custno AND t.txn_date IS NOT NULL
  AND (h.valid_from IS NULL OR CAST(h.valid_from AS DATE) <= t.txn_date)
GROUP BY t.txnno"""

# Each night's table is worked out anew from all lines up to then.
DAILY_SALES_RESTATEMENT_SQL = "WITH " + CURATED_CTE + """
, days AS (SELECT DISTINCT batch_dt, CAST(try_strptime(batch_dt, '%Y-%m-%d') AS DATE) AS day FROM txn_feed
           WHERE regexp_matches(batch_dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
             AND try_strptime(batch_dt, '%Y-%m-%d') IS NOT NULL),
dated AS (SELECT *, """ + _DATE + """ AS txn_date
          FROM (SELECT *, """ + _norm("txndate") + """ AS d FROM typed_txn WHERE txnno IS NOT NULL)),
night AS (SELECT days.day, arg_max([x.txn_date], (x.landed_at, x.line_id))[1] AS txn_date,
                 arg_max([x.amount], (x.landed_at, x.line_id))[1] AS amount
          FROM days JOIN dated x ON x.batch_dt <= days.batch_dt
          WHERE x.txnno IN (SELECT txnno FROM dated y WHERE y.txn_date = days.day)
          GROUP BY days.day, x.txnno),
f AS (SELECT day, count(*) AS n, sum(amount) AS s FROM night WHERE txn_date = day GROUP BY day),
l AS (SELECT txn_date, count(*) AS n, sum(amount) AS s FROM curated GROUP BY txn_date)
SELECT days.day AS sales_date, COALESCE(f.n, 0) AS first_txns, COALESCE(round(f.s, 2), 0) AS first_amount,
       COALESCE(l.n, 0) AS final_txns, COALESCE(round(l.s, 2), 0) AS final_amount
FROM days LEFT JOIN f ON f.day = days.day LEFT JOIN l ON l.txn_date = days.day"""

HISTORY_APPEND_AUDIT_SQL = """
WITH log AS (SELECT DISTINCT ON (entry_id) * FROM load_log),
loads AS (SELECT logged_at, entry_id, load_dt FROM log WHERE step = 'load' AND status = 'ok'),
appended AS (SELECT i.load_dt, (SELECT arg_max(l.load_dt, (l.logged_at, l.entry_id)) FROM loads l
                                WHERE (l.logged_at, l.entry_id) < (i.logged_at, i.entry_id)) AS batch_dt
             FROM log i WHERE i.step = 'insert' AND i.status = 'ok'),
batches AS (SELECT batch_dt, count(*) AS lines FROM txn_feed GROUP BY batch_dt),
n AS (SELECT load_dt, batch_dt, count(*) AS appends FROM appended GROUP BY load_dt, batch_dt)
SELECT n.load_dt, n.batch_dt, n.appends, n.appends * lines AS rows_held,
       CASE WHEN n.load_dt <> n.batch_dt THEN 'stale' WHEN appends = 1 THEN 'ok' ELSE 'doubled' END AS status
FROM n JOIN batches USING (batch_dt)
UNION ALL
SELECT batch_dt, batch_dt, 0, 0, 'missing' FROM batches
WHERE batch_dt NOT IN (SELECT batch_dt FROM n WHERE load_dt = batch_dt)"""

CUSTOMER_MERGE_DUPLICATES_SQL = "WITH " + CURATED_CTE + ", " + SNAPSHOT_CTE + """
, clusters AS (""" + CUSTOMER_DUPLICATE_CLUSTERS_SQL + """),
r AS (SELECT s.*, coalesce(c.cluster_id, s.id) AS kept, row_number() OVER (
        ORDER BY d.delivered_at NULLS FIRST, d.line_id NULLS FIRST, s.id DESC) AS place
      FROM snapshot s LEFT JOIN delivered_v d ON d.id = s.id LEFT JOIN clusters c ON c.id = s.id),
people AS (SELECT kept, coalesce(list(id ORDER BY id) FILTER (WHERE id <> kept), []) AS merged_ids,
        arg_max(custfname, place) AS custfname, arg_max(custlname, place) AS custlname,
        arg_max(custage, place) AS custage, arg_max(custprofession, place) AS custprofession
      FROM r GROUP BY kept),
sold AS (SELECT coalesce(c.cluster_id, t.custno) AS kept, count(*) AS txns, sum(t.amount) AS total_amount
      FROM curated t LEFT JOIN clusters c ON c.id = t.custno WHERE t.custno IS NOT NULL GROUP BY 1)
SELECT p.kept AS id, p.merged_ids, p.custfname, p.custlname, p.custage, p.custprofession,
       coalesce(s.txns, 0) AS txns, s.total_amount
FROM people p LEFT JOIN sold s ON s.kept = p.kept"""

CUSTOMER_ERASURE_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + """
, held AS (
  SELECT 'customers' AS store, CAST(custage AS VARCHAR) AS part, id BETWEEN 11 AND 20 AS hit FROM cust_master
  UNION ALL
  SELECT 'deliveries', file_name, regexp_full_match(trim(split_part(line, ',', 1), ' '), '[+]?0*(1[1-9]|20)')
  FROM cust_feed
  UNION ALL
  SELECT 'history', batch_dt, custno BETWEEN 11 AND 20 FROM typed_txn)
SELECT store, coalesce(part, '__HIVE_DEFAULT_PARTITION__') AS partition, count(*) AS rows_before,
       count(*) FILTER (WHERE hit) AS erased
FROM held GROUP BY store, part HAVING count(*) FILTER (WHERE hit) > 0"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + CURATED_CTE + """
, b AS (SELECT DISTINCT custno, txn_date, product FROM curated
        WHERE custno IS NOT NULL AND txn_date IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS n FROM b GROUP BY product),
pairs AS (SELECT x.product AS product_a, y.product AS product_b, count(*) AS baskets
          FROM b x JOIN b y ON x.custno = y.custno AND x.txn_date = y.txn_date AND x.product < y.product
          GROUP BY 1, 2)
SELECT product_a, product_b, baskets, p.n AS baskets_a, q.n AS baskets_b,
       baskets::DOUBLE * (SELECT count(*) FROM (SELECT DISTINCT custno, txn_date FROM b)) / (p.n::DOUBLE * q.n) AS lift
FROM pairs JOIN n p ON p.product = product_a JOIN n q ON q.product = product_b"""

_NAMED = {
    "customer_typed_parse": CUSTOMER_TYPED_PARSE_SQL,
    "customer_malformed_quarantine": CUSTOMER_MALFORMED_QUARANTINE_SQL,
    "customer_raw_split": CUSTOMER_RAW_SPLIT_SQL,
    "transaction_text_parse": TRANSACTION_TEXT_PARSE_SQL,
    "transactions_curated": TRANSACTIONS_CURATED_SQL,
    "customer_latest_snapshot": CUSTOMER_LATEST_SNAPSHOT_SQL,
    "daily_kpi_report": DAILY_KPI_REPORT_SQL,
    "spend_by_customer": SPEND_BY_CUSTOMER_SQL,
    "spend_by_category_daily": SPEND_BY_CATEGORY_DAILY_SQL,
    "spend_by_state_city": SPEND_BY_STATE_CITY_SQL,
    "spend_channel_mix": SPEND_CHANNEL_MIX_SQL,
    "monthly_spendby_pivot": MONTHLY_SPENDBY_PIVOT_SQL,
    "refunds_by_category": REFUNDS_BY_CATEGORY_SQL,
    "category_state_rollup": CATEGORY_STATE_ROLLUP_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "heavy_customers": HEAVY_CUSTOMERS_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "new_vs_returning_daily": NEW_VS_RETURNING_DAILY_SQL,
    "purchase_gaps": PURCHASE_GAPS_SQL,
    "running_spend_per_customer": RUNNING_SPEND_PER_CUSTOMER_SQL,
    "customer_rank_in_state": CUSTOMER_RANK_IN_STATE_SQL,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION_SQL,
    "daily_spend_moving_average": DAILY_SPEND_MOVING_AVERAGE_SQL,
    "amount_outliers": AMOUNT_OUTLIERS_SQL,
    "orphan_transactions": ORPHAN_TRANSACTIONS_SQL,
    "customers_without_purchases": CUSTOMERS_WITHOUT_PURCHASES_SQL,
    "customer_transaction_enrich": CUSTOMER_TRANSACTION_ENRICH_SQL,
    "spend_by_age_band": SPEND_BY_AGE_BAND_SQL,
    "spend_by_profession": SPEND_BY_PROFESSION_SQL,
    "customer_lifetime_summary": CUSTOMER_LIFETIME_SUMMARY_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "transaction_duplicate_lines": TRANSACTION_DUPLICATE_LINES_SQL,
    "batch_landing_lag": BATCH_LANDING_LAG_SQL,
    "daily_volume_anomalies": DAILY_VOLUME_ANOMALIES_SQL,
    "delivery_row_counts": DELIVERY_ROW_COUNTS_SQL,
    "landing_decoys": LANDING_DECOYS_SQL,
    "dated_file_arrival": DATED_FILE_ARRIVAL_SQL,
    "load_run_summary": LOAD_RUN_SUMMARY_SQL,
    "missing_load_dates": MISSING_LOAD_DATES_SQL,
    "stale_staging_appends": STALE_STAGING_APPENDS_SQL,
    "master_key_violations": MASTER_KEY_VIOLATIONS_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "delivery_quality_summary": DELIVERY_QUALITY_SUMMARY_SQL,
    "master_extract_reconciliation": MASTER_EXTRACT_RECONCILIATION_SQL,
    "transactions_history_rebuild": TRANSACTIONS_HISTORY_REBUILD_SQL,
    "history_date_range_read": HISTORY_DATE_RANGE_READ_SQL,
    "history_partition_text": HISTORY_PARTITION_TEXT_SQL,
    "batch_reconciliation": BATCH_RECONCILIATION_SQL,
    "transactions_load_resume": TRANSACTIONS_LOAD_RESUME_SQL,
    "age_partition_inventory": AGE_PARTITION_INVENTORY_SQL,
    "customers_by_age_range": CUSTOMERS_BY_AGE_RANGE_SQL,
    "customer_json_export": CUSTOMER_JSON_EXPORT_SQL,
    "customer_upsert_merge": CUSTOMER_UPSERT_MERGE_SQL,
    "customer_scd2_history": CUSTOMER_SCD2_HISTORY_SQL,
    "customer_delivery_diff": CUSTOMER_DELIVERY_DIFF_SQL,
    "customer_duplicate_clusters": CUSTOMER_DUPLICATE_CLUSTERS_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "txndate_format_profile": TXNDATE_FORMAT_PROFILE_SQL,
    "txnno_conflicts": TXNNO_CONFLICTS_SQL,
    "value_variants_report": VALUE_VARIANTS_REPORT_SQL,
    "column_null_profile": COLUMN_NULL_PROFILE_SQL,
    "customer_age_drift": CUSTOMER_AGE_DRIFT_SQL,
    "sales_fact_build": SALES_FACT_BUILD_SQL,
    "daily_sales_restatement": DAILY_SALES_RESTATEMENT_SQL,
    "history_append_audit": HISTORY_APPEND_AUDIT_SQL,
    "customer_merge_duplicates": CUSTOMER_MERGE_DUPLICATES_SQL,
    "customer_erasure": CUSTOMER_ERASURE_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
}


def all_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL for the queries whose result SQL states exactly."""
    return dict(_NAMED)
