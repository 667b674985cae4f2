"""Credit-cure queries for the default process month, and their DuckDB texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.config import DEFAULT_MONTH, DEFAULT_RANGE
from tallyframe.functions.periods import first_day, last_day, process_months, shift_month
from tallyframe.plans import credit as C
from tallyframe.plans import credit_jobs as J
from tallyframe.plans import cure_reports as CR
from tallyframe.runtime import file_fingerprint, new_run_folder, work_path
from tallyframe.sources.tables import table_path

M = DEFAULT_MONTH


def _tables(spark: SparkSession, root: str, *names: str) -> C.CreditTables:
    return C.load_credit_tables(spark, root, list(names) or None)


def _ym(expr: str) -> str:
    return f"(year({expr}) * 100 + month({expr}))"


def _d(day) -> str:
    return f"DATE '{day.isoformat()}'"


def _cure_ctes(M: int) -> dict[str, str]:
    """The DuckDB CTE chains of the credit stages for process month ``M``."""
    _M_FIRST, _M_LAST, _M_NEXT = _d(first_day(M)), _d(last_day(M)), _d(first_day(shift_month(M, 1)))

    _LEDGER_CTE = f"""
    scoped AS (
      SELECT * FROM ledger_days
      WHERE run_date >= {_M_FIRST} AND run_date < {_M_NEXT}
        AND source_system IN ('LOAN', 'CARD') AND starts_with(ledger_code, '14')
        AND currency_key = 1 AND charge_flag = 'N'
    ),
    latest_party AS (
      SELECT DISTINCT party_id, debtor_type FROM parties
      WHERE snapshot_day = (SELECT max(snapshot_day) FROM parties)
    ),
    clients AS (
      SELECT DISTINCT party_id, segment AS client_segment, client_code FROM parties WHERE is_deleted = 'N'
    ),
    rollup AS (
      SELECT s.account_id, s.currency, s.party_id, s.day, s.source_system, s.segment,
             lp.debtor_type, c.client_segment, c.client_code,
             max(CASE WHEN trim(s.product_code) = 'CTEORD' THEN 'CTAACT' ELSE trim(s.product_code) END) AS product,
             coalesce(CAST(sum(s.closing_balance) AS DECIMAL(23, 6)), 0) AS closing_total,
             sum(s.average_balance) AS average_total
      FROM scoped s
      LEFT JOIN latest_party lp ON s.party_id = lp.party_id
      LEFT JOIN clients c ON s.party_id = c.party_id
      GROUP BY s.account_id, s.currency, s.party_id, s.day, s.source_system, s.segment,
               lp.debtor_type, c.client_segment, c.client_code
    ),
    master AS (SELECT DISTINCT account_id, party_id, product FROM rollup)"""

    _BENEFIT_CTE = f"""
    cards_m AS (
      SELECT DISTINCT account_id FROM account_snapshots WHERE app_code = 'CARD' AND run_date = {_M_LAST}
    ),
    card_accts AS (SELECT DISTINCT account_id FROM account_snapshots WHERE app_code = 'CARD'),
    loans AS (SELECT DISTINCT account_id FROM account_snapshots WHERE app_code = 'LOAN'),
    benefit_accounts AS (
      SELECT b.account_id, b.new_account_id, c1.account_id AS card_key, c2.account_id AS new_card_key,
             b.action, b.executed_on
      FROM benefits b
      LEFT JOIN cards_m c1 ON b.account_id = c1.account_id
      LEFT JOIN cards_m c2 ON b.new_account_id = c2.account_id
    ),
    pairs AS (
      SELECT account_id AS account_key, card_key, executed_on FROM benefit_accounts
      UNION ALL
      SELECT new_account_id AS account_key, new_card_key AS card_key, executed_on FROM benefit_accounts
    ),
    latest_benefit AS (
      SELECT g.account_key, g.card_key, g.latest_benefit_on, {_ym('g.latest_benefit_on')} AS benefit_month,
             {_ym("(g.latest_benefit_on + CASE WHEN l.account_id IS NOT NULL THEN INTERVAL 6 MONTH ELSE INTERVAL 12 MONTH END)")} AS release_month
      FROM (SELECT account_key, card_key, max(executed_on) AS latest_benefit_on FROM pairs GROUP BY account_key, card_key) g
      LEFT JOIN loans l ON g.account_key = l.account_id
    ),
    zero_months AS (
      SELECT account_id, {_ym('day')} AS month, count(DISTINCT day) AS days
      FROM card_days WHERE day >= DATE '2021-01-01'
      GROUP BY account_id, {_ym('day')}
      HAVING NOT bool_or(coalesce(balance > 0, false))
    ),
    reduced AS (
      SELECT DISTINCT k AS account_id FROM (
        SELECT account_id AS k FROM benefits WHERE action NOT IN ('Skip', 'Freeze')
        UNION ALL SELECT new_account_id AS k FROM benefits WHERE action NOT IN ('Skip', 'Freeze')
      ) WHERE k IS NOT NULL
    ),
    redkeys AS (
      SELECT DISTINCT k AS account_id FROM (
        SELECT account_id AS k FROM benefits WHERE action = 'Reduction'
        UNION ALL SELECT new_account_id AS k FROM benefits WHERE action = 'Reduction'
      ) WHERE k IS NOT NULL
    ),
    first_due AS (
      SELECT new_account_id AS account_id, max(first_due_on) AS first_due_on FROM benefits
      WHERE new_account_id IS NOT NULL AND first_due_on IS NOT NULL GROUP BY new_account_id
    )"""

    _B6 = shift_month(M, -6)
    _FEATURES_CTE = f"""{_LEDGER_CTE},{_BENEFIT_CTE},
    rkeys AS (SELECT DISTINCT new_account_id AS key FROM benefits WHERE new_account_id IS NOT NULL),
    snap_m AS (SELECT account_id, currency FROM account_snapshots WHERE run_date = {_M_LAST}),
    resched AS (
      SELECT DISTINCT m.account_id, k.key AS new_account_id, s.currency, m.product
      FROM rkeys k LEFT JOIN master m ON m.account_id = k.key LEFT JOIN snap_m s ON s.account_id = m.account_id
    ),
    base AS (SELECT account_id, currency FROM resched WHERE account_id IS NOT NULL),
    lmonthly AS (
      SELECT account_id, {_ym('day')} AS month, max(days_overdue) AS days_overdue FROM loan_days
      WHERE day >= {_d(first_day(shift_month(M, -5)))} AND day < {_M_NEXT} GROUP BY account_id, {_ym('day')}
    ),
    lo AS (
      SELECT l.account_id, l.day, l.principal, {_ym('l.day')} AS m,
             {_ym('f.first_due_on')} AS m1, {_ym("(f.first_due_on + INTERVAL 1 MONTH)")} AS m2
      FROM loan_days l JOIN first_due f USING (account_id) WHERE l.principal IS NOT NULL
    ),
    ob AS (
      SELECT account_id,
             arg_max(principal, struct_pack(d := day, p := principal)) FILTER (WHERE m = m1) AS p1,
             arg_max(principal, struct_pack(d := day, p := principal)) FILTER (WHERE m = m2) AS p2
      FROM lo GROUP BY account_id
    ),
    opening AS (
      SELECT f.account_id, f.first_due_on, coalesce(ob.p1, ob.p2) AS opening_balance
      FROM first_due f LEFT JOIN ob USING (account_id)
    ),
    closing AS (
      SELECT account_id, max(principal) AS closing_balance FROM loan_days WHERE day = {_M_LAST} GROUP BY account_id
    ),
    paid AS (
      SELECT account_id,
             max(instalments_pending) FILTER (WHERE {_ym('day')} = {_B6}) AS pending_before,
             max(instalments_pending) FILTER (WHERE {_ym('day')} = {M}) AS pending_now,
             CAST(max(instalments_pending) FILTER (WHERE {_ym('day')} = {_B6})
                  - max(instalments_pending) FILTER (WHERE {_ym('day')} = {M}) AS INTEGER) AS paid
      FROM loan_days
      WHERE (day >= {_d(first_day(_B6))} AND day < {_d(first_day(shift_month(_B6, 1)))})
         OR (day >= {_M_FIRST} AND day < {_M_NEXT})
      GROUP BY account_id
    ),
    loan_features AS (
      SELECT DISTINCT b.account_id, b.currency, lm.month, (r.account_id IS NOT NULL) AS reduced,
             fd.first_due_on, o.opening_balance, c.closing_balance, lm.days_overdue,
             CASE WHEN fd.first_due_on IS NOT NULL AND lm.month >= {_ym('fd.first_due_on')}
                       AND lm.days_overdue BETWEEN 0 AND 8 THEN 1 ELSE 0 END AS on_time,
             p.paid AS instalments_paid
      FROM base b JOIN lmonthly lm ON lm.account_id = b.account_id
      LEFT JOIN first_due fd ON fd.account_id = b.account_id
      LEFT JOIN reduced r ON r.account_id = b.account_id
      LEFT JOIN opening o ON o.account_id = b.account_id
      LEFT JOIN closing c ON c.account_id = b.account_id
      LEFT JOIN paid p ON p.account_id = b.account_id
    ),
    cmonthly AS (
      SELECT account_id, {_ym('day')} AS month, max(days_overdue) AS days_overdue FROM card_days
      WHERE day >= {_d(first_day(shift_month(M, -11)))} AND day < {_M_NEXT} GROUP BY account_id, {_ym('day')}
    ),
    card_features AS (
      SELECT DISTINCT b.account_id, b.currency, cm.month,
             CASE WHEN rk.account_id IS NOT NULL THEN 'minimum' ELSE 'full' END AS payer,
             fd.first_due_on, cm.days_overdue,
             CASE WHEN fd.first_due_on IS NOT NULL AND cm.month >= {_ym('fd.first_due_on')}
                       AND cm.days_overdue BETWEEN 0 AND 8 THEN 1 ELSE 0 END AS on_time
      FROM base b JOIN cmonthly cm ON cm.account_id = b.account_id
      LEFT JOIN redkeys rk ON rk.account_id = b.account_id
      LEFT JOIN first_due fd ON fd.account_id = b.account_id
    ),"""


    def _loan_cure_sql(condition: str) -> str:
        # Exact mean rounded half away from zero at 6 decimals, in integer micro-units.
        return f"""(
      SELECT {M} AS month, account_id,
             CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(30, 0)) * CAST(0.000001 AS DECIMAL(7, 6))
                  AS DECIMAL(23, 6)) AS closing_converted
      FROM (
        SELECT account_id,
               CAST(sum(CASE WHEN currency = '1001' THEN closing_balance * 4 ELSE closing_balance END) * 1000000 AS HUGEINT) AS s,
               count(closing_balance) AS n,
               count(DISTINCT CASE WHEN on_time = 1 THEN month END) AS k
        FROM loan_features WHERE {condition} GROUP BY account_id
      ) WHERE k = 6
    )"""


    _CURE_CTE = f"""{_FEATURES_CTE}
    loan_standard AS {_loan_cure_sql("NOT reduced AND closing_balance > 0 AND instalments_paid >= 6")},
    loan_reduced AS {_loan_cure_sql("reduced AND opening_balance > 0 AND closing_balance <= opening_balance * 0.8 AND instalments_paid >= 6")},
    card_minimum AS (
      SELECT {M} AS month, account_id FROM card_features
      WHERE payer = 'minimum' AND month BETWEEN {shift_month(M, -5)} AND {M}
      GROUP BY account_id HAVING count(DISTINCT CASE WHEN on_time = 1 THEN month END) = 6
    ),
    card_full AS (
      SELECT {M} AS month, account_id FROM card_features
      WHERE payer = 'full' AND month BETWEEN {shift_month(M, -11)} AND {M}
      GROUP BY account_id HAVING count(DISTINCT CASE WHEN on_time = 1 THEN month END) = 12
    ),
    cured AS (
      SELECT DISTINCT month, account_id FROM (
        SELECT month, account_id FROM loan_standard UNION ALL SELECT month, account_id FROM loan_reduced
        UNION ALL SELECT month, account_id FROM card_minimum UNION ALL SELECT month, account_id FROM card_full)
    ),
    hold_initial AS (
      SELECT c.month, c.account_id, coalesce(b.release_month, k.release_month) AS release_month,
             CASE WHEN c.month < b.release_month THEN 1 WHEN c.month < k.release_month THEN 1 ELSE 0 END AS held
      FROM cured c LEFT JOIN latest_benefit b ON b.account_key = c.account_id
      LEFT JOIN latest_benefit k ON k.card_key = c.account_id
    ),
    released AS (
      SELECT account_id, release_month, max(month) AS month FROM hold_initial
      WHERE held = 0 AND account_id IN (SELECT account_id FROM card_accts)
      GROUP BY account_id, release_month
    ),
    schedule AS (
      SELECT lb.account_key, lb.card_key, lb.latest_benefit_on, lb.benefit_month,
             {_ym('''(lb.latest_benefit_on + CASE
                WHEN lb.card_key IN (SELECT account_id FROM released) AND lb.latest_benefit_on < DATE '2022-10-01' THEN INTERVAL 6 MONTH
                WHEN lb.account_key IN (SELECT account_id FROM loans) THEN INTERVAL 6 MONTH
                ELSE INTERVAL 12 MONTH END)''')} AS release_month
      FROM latest_benefit lb
    ),
    hold_final AS (
      SELECT c.month, c.account_id, coalesce(b.release_month, k.release_month) AS release_month,
             CASE WHEN c.month < b.release_month THEN 1 WHEN c.month < k.release_month THEN 1 ELSE 0 END AS held
      FROM cured c LEFT JOIN schedule b ON b.account_key = c.account_id
      LEFT JOIN schedule k ON k.card_key = c.account_id
    )"""


    return {"ledger": _LEDGER_CTE, "benefit": _BENEFIT_CTE, "features": _FEATURES_CTE, "cure": _CURE_CTE}


_CTES = _cure_ctes(M)
_LEDGER_CTE, _BENEFIT_CTE = _CTES["ledger"], _CTES["benefit"]
_FEATURES_CTE, _CURE_CTE = _CTES["features"], _CTES["cure"]

LEDGER_BALANCE_ROLLUP_SQL = f"WITH {_LEDGER_CTE}\nSELECT * FROM rollup"
CREDIT_ACCOUNT_MASTER_SQL = f"WITH {_LEDGER_CTE}\nSELECT * FROM master"
PARTY_LATEST_SNAPSHOT_SQL = f"WITH {_LEDGER_CTE}\nSELECT * FROM latest_party"
CREDIT_BENEFIT_ACCOUNTS_SQL = f"WITH {_BENEFIT_CTE}\nSELECT * FROM benefit_accounts"
CREDIT_LATEST_BENEFIT_SQL = f"WITH {_BENEFIT_CTE}\nSELECT * FROM latest_benefit"
CREDIT_REDUCED_ACCOUNTS_SQL = f"WITH {_BENEFIT_CTE}\nSELECT * FROM reduced"
CARD_ZERO_BALANCE_MONTHS_SQL = f"WITH {_BENEFIT_CTE}\nSELECT * FROM zero_months"
CREDIT_ZERO_BALANCE_CARDS_SQL = f"""WITH {_BENEFIT_CTE}
SELECT DISTINCT lb.card_key FROM latest_benefit lb
WHERE lb.account_key IN (SELECT account_id FROM card_accts)
  AND EXISTS (SELECT 1 FROM zero_months z WHERE z.account_id = lb.account_key AND z.month >= lb.benefit_month)
"""
LOAN_MONTHLY_WORST_OVERDUE_SQL = f"""
SELECT account_id, {_ym('day')} AS month, max(days_overdue) AS worst_overdue, count(DISTINCT day) AS days
FROM loan_days GROUP BY account_id, {_ym('day')}
"""
CARD_MONTHLY_WORST_OVERDUE_SQL = LOAN_MONTHLY_WORST_OVERDUE_SQL.replace("loan_days", "card_days")
LOAN_INSTALMENTS_PAID_SQL = f"WITH {_FEATURES_CTE} x AS (SELECT 1)\nSELECT * FROM paid"
LOAN_OPENING_BALANCE_SQL = f"WITH {_FEATURES_CTE} x AS (SELECT 1)\nSELECT * FROM opening"
CREDIT_RESCHEDULED_MASTER_SQL = f"WITH {_FEATURES_CTE} x AS (SELECT 1)\nSELECT * FROM resched"
CREDIT_LOAN_FEATURES_SQL = f"WITH {_FEATURES_CTE} x AS (SELECT 1)\nSELECT * FROM loan_features"
CREDIT_CARD_FEATURES_SQL = f"WITH {_FEATURES_CTE} x AS (SELECT 1)\nSELECT * FROM card_features"
CREDIT_CURE_LOAN_STANDARD_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM loan_standard"
CREDIT_CURE_LOAN_REDUCED_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM loan_reduced"
CREDIT_CURE_CARD_MINIMUM_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM card_minimum"
CREDIT_CURE_CARD_FULL_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM card_full"
CREDIT_CURED_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM cured"
CREDIT_HOLD_INITIAL_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM hold_initial"
CREDIT_RELEASED_CARDS_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM released"
CREDIT_RELEASE_SCHEDULE_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM schedule"
CREDIT_HOLD_FINAL_SQL = f"WITH {_CURE_CTE}\nSELECT * FROM hold_final"
CREDIT_HELD_CARDS_SQL = f"""WITH {_CURE_CTE}
SELECT * FROM hold_final WHERE held = 1 AND account_id IN (SELECT account_id FROM card_accts)
"""


def ledger_balance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The month's scoped ledger rolled up per account, day and party attributes."""
    return C.ledger_balance_rollup(_tables(spark, root, "ledger_days", "parties"), M)


def party_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Debtor type of each party on the table's latest snapshot day."""
    return C.party_latest_snapshot(_tables(spark, root, "parties"))


def credit_account_master(spark: SparkSession, root: str) -> DataFrame:
    """Credit accounts booked in the process month's ledger, with owner and product."""
    return C.credit_account_master(_tables(spark, root, "ledger_days", "parties"), M)


def credit_benefit_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each benefit with its two keys checked against the month-end card snapshot."""
    return C.credit_benefit_accounts(_tables(spark, root, "benefits", "account_snapshots"), M)


def credit_latest_benefit(spark: SparkSession, root: str) -> DataFrame:
    """Latest benefit per account and card key, with its release month."""
    return C.credit_latest_benefit(_tables(spark, root, "benefits", "account_snapshots"), M)


def credit_reduced_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Both keys of every benefit other than a skip or a freeze."""
    return C.credit_reduced_accounts(_tables(spark, root, "benefits"))


def card_zero_balance_months(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a card had balance rows but never a positive balance."""
    return C.card_zero_balance_months(_tables(spark, root, "card_days"))


def credit_zero_balance_cards(spark: SparkSession, root: str) -> DataFrame:
    """Card keys of rescheduled cards with a zero-balance month since their latest benefit."""
    return C.credit_zero_balance_cards(_tables(spark, root, "benefits", "account_snapshots", "card_days"), M)


def loan_monthly_worst_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Worst days overdue per loan and calendar month over the whole history."""
    return C.monthly_worst_overdue(_tables(spark, root, "loan_days").get("loan_days"))


def card_monthly_worst_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Worst days overdue per card and calendar month over the whole history."""
    return C.monthly_worst_overdue(_tables(spark, root, "card_days").get("card_days"))


def loan_instalments_paid(spark: SparkSession, root: str) -> DataFrame:
    """Instalments each loan paid over the six months ending in the process month."""
    return C.loan_instalments_paid(_tables(spark, root, "loan_days"), M)


def loan_opening_balance(spark: SparkSession, root: str) -> DataFrame:
    """Principal of each post-benefit loan at the end of its first-due month, or the next."""
    return C.loan_opening_balance(_tables(spark, root, "benefits", "loan_days"))


def credit_rescheduled_master(spark: SparkSession, root: str) -> DataFrame:
    """Post-benefit keys matched to the month's account master, with month-end currency."""
    return C.credit_rescheduled_master(_tables(spark, root, "ledger_days", "parties", "benefits", "account_snapshots"), M)


def credit_loan_features(spark: SparkSession, root: str) -> DataFrame:
    """Per rescheduled loan and month of the last six: the loan cure rule inputs."""
    return C.credit_loan_features(_tables(spark, root), M)


def credit_card_features(spark: SparkSession, root: str) -> DataFrame:
    """Per rescheduled card and month of the last twelve: the card cure rule inputs."""
    return C.credit_card_features(_tables(spark, root), M)


def credit_cure_loan_standard(spark: SparkSession, root: str) -> DataFrame:
    """Loans without instalment reduction that are cured."""
    return C.credit_cure_loan_standard(_tables(spark, root), M)


def credit_cure_loan_reduced(spark: SparkSession, root: str) -> DataFrame:
    """Loans with reduced instalments that are cured."""
    return C.credit_cure_loan_reduced(_tables(spark, root), M)


def credit_cure_card_minimum(spark: SparkSession, root: str) -> DataFrame:
    """Minimum-payment cards cured by six on-time months."""
    return C.credit_cure_card_minimum(_tables(spark, root), M)


def credit_cure_card_full(spark: SparkSession, root: str) -> DataFrame:
    """Full-payment cards cured by twelve on-time months."""
    return C.credit_cure_card_full(_tables(spark, root), M)


def credit_cured(spark: SparkSession, root: str) -> DataFrame:
    """All accounts cured in the process month under any rule."""
    return C.credit_cured(_tables(spark, root), M)


def credit_hold_initial(spark: SparkSession, root: str) -> DataFrame:
    """Cured accounts marked held while before their latest benefit's release month."""
    return C.credit_hold_initial(_tables(spark, root), M)


def credit_released_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cured card accounts no longer held back, with their release month."""
    return C.credit_released_cards(_tables(spark, root), M)


def credit_release_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Release months revised for cards cleaned and benefited before the cutoff."""
    return C.credit_release_schedule(_tables(spark, root), M)


def credit_hold_final(spark: SparkSession, root: str) -> DataFrame:
    """The hold check repeated against the revised release schedule."""
    return C.credit_hold_final(_tables(spark, root), M)


def credit_held_cards(spark: SparkSession, root: str) -> DataFrame:
    """Cured card accounts still held under the revised schedule."""
    return C.credit_held_cards(_tables(spark, root), M)


def _month_run_sql(month: int) -> str:
    benefit = _cure_ctes(month)["benefit"]
    return f"""SELECT * FROM (WITH {benefit}
SELECT DISTINCT CAST({month} AS INTEGER) AS process_month, lb.card_key FROM latest_benefit lb
WHERE lb.account_key IN (SELECT account_id FROM card_accts)
  AND EXISTS (SELECT 1 FROM zero_months z WHERE z.account_id = lb.account_key AND z.month >= lb.benefit_month))"""


def _cured_sql(month: int) -> str:
    return f"SELECT * FROM (WITH {_cure_ctes(month)['cure']}\nSELECT * FROM cured)"


_RULE_NAMES = ["loan_standard", "loan_reduced", "card_minimum", "card_full"]


def _summary_sql(months: list[int]) -> str:
    grid = " UNION ALL ".join(
        f"SELECT CAST({m} AS INTEGER) AS month, '{r}' AS rule" for m in months for r in _RULE_NAMES
    )
    counts = " UNION ALL ".join(
        f"SELECT * FROM (WITH {_cure_ctes(m)['cure']}\n"
        + " UNION ALL ".join(
            f"SELECT CAST({m} AS INTEGER) AS month, '{r}' AS rule, count(DISTINCT account_id) AS n FROM {r}"
            for r in _RULE_NAMES
        )
        + ")"
        for m in months
    )
    return f"""SELECT g.month, g.rule, CAST(coalesce(c.n, 0) AS BIGINT) AS accounts
FROM ({grid}) g LEFT JOIN ({counts}) c ON g.month = c.month AND g.rule = c.rule"""


_RANGE = process_months(*DEFAULT_RANGE)
CREDIT_CURE_MONTH_RUN_SQL = _month_run_sql(M)
CREDIT_CURE_BACKFILL_SQL = "\nUNION ALL\n".join(_month_run_sql(m) for m in _RANGE)
CREDIT_CURED_BACKFILL_SQL = "SELECT DISTINCT * FROM (" + "\nUNION ALL\n".join(_cured_sql(m) for m in _RANGE) + ")"
CREDIT_CURE_SUMMARY_SQL = _summary_sql(_RANGE)

_ZERO_BALANCE_INPUTS = ["benefits", "account_snapshots", "card_days"]


def _job_target(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of a credit job in the shared work folder, keyed by its input files and rules.

    A rerun on the same files writes into the same table (so only the month's partition is
    replaced and a backfill resumes), while changed inputs or rules get a table of their own.
    """
    paths = [table_path(root, n) for n in _ZERO_BALANCE_INPUTS]
    return work_path(spark, job, file_fingerprint(spark, paths, C.DEFAULT, C.PLAN_VERSION))


def credit_cure_month_run(spark: SparkSession, root: str) -> DataFrame:
    """The monthly credit job for the default month: write partition M and return its rows."""
    t = _tables(spark, root, *_ZERO_BALANCE_INPUTS)
    return J.credit_cure_month_run(spark, t, M, _job_target(spark, root, "credit_cure_month_run"))


def credit_cure_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The monthly credit job for every month of the default range, restartable."""
    t = _tables(spark, root, *_ZERO_BALANCE_INPUTS)
    return J.credit_cure_backfill(spark, t, *DEFAULT_RANGE, _job_target(spark, root, "credit_cure_backfill"))


def credit_cured_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Cured accounts for every month of the default range, keyed by month."""
    return J.credit_cured_backfill(_tables(spark, root), *DEFAULT_RANGE)


def credit_cure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cured accounts per month and cure rule over the default range."""
    return J.credit_cure_summary(_tables(spark, root), *DEFAULT_RANGE)


def credit_cure_decisions(spark: SparkSession, root: str) -> DataFrame:
    """How each rescheduled account met each condition of its cure rule."""
    return CR.credit_cure_decisions(_tables(spark, root), M)


def credit_cure_range_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts cured, held and released per month of the default range, rule and product."""
    return CR.credit_cure_range_report(_tables(spark, root), *DEFAULT_RANGE, new_run_folder(spark, "cure_range_report"))


def credit_cure_relapse(spark: SparkSession, root: str) -> DataFrame:
    """Accounts cured in 2023 and whether they fell overdue again within six months."""
    return CR.credit_cure_relapse(_tables(spark, root), 202301, 202312, new_run_folder(spark, "cure_relapse"))


def credit_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    """Cure status of every rescheduled account in the process month, written for later use."""
    return CR.credit_delivery_job(_tables(spark, root), M, last_day(M), work_path(spark, "credit_delivery"))


def credit_grace_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that each cure rule would cure under any other limit of days overdue."""
    return CR.credit_grace_sensitivity(_tables(spark, root), M)


CREDIT_OVERDUE_MIGRATION_SQL = """
WITH days AS (
  SELECT 'loan' AS kind, account_id, day, days_overdue FROM loan_days
  UNION ALL SELECT 'card', account_id, day, days_overdue FROM card_days
),
states AS (
  SELECT kind, account_id, CAST(date_trunc('month', day) AS DATE) AS m,
         CASE WHEN max(days_overdue) > 8 THEN 'late' WHEN max(days_overdue) >= 0 THEN 'on_time' ELSE 'unknown' END AS state
  FROM days GROUP BY ALL
),
spans AS (SELECT kind, min(m) AS first, max(m) AS last FROM states GROUP BY kind),
touched AS (SELECT kind, account_id, m FROM states UNION SELECT kind, account_id, CAST(m - INTERVAL 1 MONTH AS DATE) FROM states)
SELECT t.kind, CAST(year(t.m) * 100 + month(t.m) AS INTEGER) AS month,
       EXISTS (SELECT 1 FROM benefits b WHERE b.new_account_id = t.account_id AND b.executed_on <= last_day(t.m)) AS rescheduled,
       coalesce(a.state, 'unknown') AS from_state, coalesce(z.state, 'unknown') AS to_state, count(*) AS accounts
FROM touched t JOIN spans s ON s.kind = t.kind AND t.m >= s.first AND t.m < s.last
LEFT JOIN states a ON a.kind = t.kind AND a.account_id = t.account_id AND a.m = t.m
LEFT JOIN states z ON z.kind = t.kind AND z.account_id = t.account_id AND z.m = CAST(t.m + INTERVAL 1 MONTH AS DATE)
GROUP BY ALL
"""


def credit_overdue_migration(spark: SparkSession, root: str) -> DataFrame:
    """Loans and cards moving between on time and late from each month to the next."""
    return CR.credit_overdue_migration(_tables(spark, root, "loan_days", "card_days", "benefits"))


LEDGER_MONTH_CLOSE_SQL = f"""
WITH scoped AS (
  SELECT *, {_ym('run_date')} AS run_month FROM ledger_days
  WHERE source_system IN ('LOAN', 'CARD') AND starts_with(ledger_code, '14')
    AND currency_key = 1 AND charge_flag = 'N'
),
latest_party AS (
  SELECT DISTINCT party_id, debtor_type FROM parties WHERE snapshot_day = (SELECT max(snapshot_day) FROM parties)
),
clients AS (
  SELECT DISTINCT party_id, segment AS client_segment, client_code FROM parties WHERE is_deleted = 'N'
),
rollup AS (
  SELECT s.run_month, s.account_id, s.party_id,
         max(CASE WHEN trim(s.product_code) = 'CTEORD' THEN 'CTAACT' ELSE trim(s.product_code) END) AS product
  FROM scoped s
  LEFT JOIN latest_party lp ON s.party_id = lp.party_id
  LEFT JOIN clients c ON s.party_id = c.party_id
  GROUP BY s.run_month, s.account_id, s.currency, s.party_id, s.day, s.source_system, s.segment,
           lp.debtor_type, c.client_segment, c.client_code
)
SELECT DISTINCT CAST(run_month AS INTEGER) AS month, account_id, party_id, product FROM rollup
"""
