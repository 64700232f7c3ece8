"""Reference SQL for the expected results of the settlement jobs."""

from tunetally.plans.common_sql import (
    ARTIST_LINES,
    LEDGER_ENTRIES,
    HOST_LINES,
    JUNE,
    LABEL_LINES,
    LABELS,
    money,
)

# CTEs for the month's fees, payouts and existing ledger balances.
SETTLEMENT_CTES = f"""WITH
    fees AS (SELECT {money("sum(monthly_fee)")} AS amount FROM subscribers WHERE is_active),
    to_hosts AS (
        SELECT 'earner' AS book, earner_id AS party_id, sum(amount) AS amount
        FROM {HOST_LINES} GROUP BY earner_id),
    to_labels AS (
        SELECT 'earner' AS book, earner_id AS party_id, coalesce(sum(amount), 0) AS amount
        FROM {LABELS} LEFT JOIN {LABEL_LINES} ON label_id = earner_id GROUP BY earner_id),
    to_earners AS (FROM to_hosts UNION ALL FROM to_labels),
    to_artists AS (
        SELECT 'artist' AS book, artist_id AS party_id, sum(amount) AS amount
        FROM {ARTIST_LINES} GROUP BY artist_id),
    june AS (
        SELECT book, party_id, sum(amount) AS amount FROM {LEDGER_ENTRIES}
        WHERE month = {JUNE} GROUP BY book, party_id)"""

TOTAL_FEES = "(SELECT amount FROM fees)"
TOTAL_EARNER_PAYOUTS = "(SELECT coalesce(sum(amount), 0) FROM to_earners)"
TOTAL_ARTIST_PAYOUTS = "(SELECT coalesce(sum(amount), 0) FROM to_artists)"


def book_total(book: str) -> str:
    """Return a scalar subquery for the all-time total of one book in the exported ledgers."""
    return f"(SELECT coalesce(sum(amount), 0) FROM ledgers WHERE book = '{book}')"


def _month_balances_query(income_expr: str) -> str:
    return f"""{SETTLEMENT_CTES}
        SELECT book, party_id, {money("sum(amount)")} AS amount
        FROM (FROM june UNION ALL FROM to_earners UNION ALL FROM to_artists
              UNION ALL SELECT 'revenue', 'platform', {income_expr} - {TOTAL_EARNER_PAYOUTS})
        GROUP BY book, party_id"""


def _payout_step_query(payouts_cte: str) -> str:
    return f"""{SETTLEMENT_CTES}
        SELECT book, party_id, {money("p.amount")} AS posted,
               {money("coalesce(p.amount, 0) + coalesce(june.amount, 0)")} AS amount
        FROM (FROM {payouts_cte} UNION ALL SELECT 'revenue', 'platform', -sum(amount) FROM {payouts_cte}) p
        LEFT JOIN june USING (book, party_id)"""


SETTLE_MONTH = _month_balances_query(TOTAL_FEES)
PAY_EARNERS = _month_balances_query("0")
PAY_HOSTS = _payout_step_query("to_hosts")
PAY_LABELS = _payout_step_query("to_labels")

PREVIEW_SETTLEMENT = f"""{SETTLEMENT_CTES}
    SELECT step, book, party_id, {money("amount")} AS amount
    FROM (SELECT 'artists' AS step, * FROM to_artists
          UNION ALL SELECT 'subscriptions', 'revenue', 'platform', amount FROM fees
          UNION ALL SELECT 'hosts', * FROM to_hosts
          UNION ALL SELECT 'hosts', 'revenue', 'platform', -sum(amount) FROM to_hosts
          UNION ALL SELECT 'labels', * FROM to_labels
          UNION ALL SELECT 'labels', 'revenue', 'platform', -sum(amount) FROM to_labels)"""

PAY_ARTISTS = f"""{SETTLEMENT_CTES}
    SELECT party_id AS artist_id, {money("p.amount")} AS posted,
           {money("p.amount + coalesce(june.amount, 0)")} AS amount
    FROM to_artists p LEFT JOIN june USING (book, party_id)"""

COLLECT_SUBSCRIPTIONS = f"""{SETTLEMENT_CTES}
    SELECT month, {money("sum(posted)")} AS posted, {money("sum(amount)")} AS revenue
    FROM (SELECT month, 0 AS posted, amount FROM {LEDGER_ENTRIES} WHERE book = 'revenue'
          UNION ALL SELECT {JUNE}, amount, amount FROM fees)
    GROUP BY month"""

DEDUCT_MONTH_PAYOUTS = f"""
    SELECT {JUNE} AS month, host_paid, label_paid,
           {money("stored - host_paid - label_paid")} AS revenue
    FROM (
        SELECT {money("sum(amount) FILTER (book = 'earner' AND earner_type = 'host')")} host_paid,
               {money("sum(amount) FILTER (book = 'earner' AND earner_type = 'label')")} label_paid,
               {money("sum(amount) FILTER (book = 'revenue')")} AS stored
        FROM {LEDGER_ENTRIES} LEFT JOIN earners ON earner_id = party_id
        WHERE month = {JUNE})"""

SETTLE_MONTH_RESTART = f"""{SETTLEMENT_CTES}
    SELECT book, {money("before")} AS stored, {money("added")} AS posted,
           {money("before + added")} AS amount
    FROM (SELECT 'earner' AS book, {book_total("earner")} AS before, {TOTAL_EARNER_PAYOUTS} AS added
          UNION ALL SELECT 'artist', {book_total("artist")}, {TOTAL_ARTIST_PAYOUTS}
          UNION ALL SELECT 'revenue', {book_total("revenue")}, {TOTAL_FEES} - {TOTAL_EARNER_PAYOUTS})"""
