"""SQL queries defining the expected results of the financial reports."""

from tunetally.plans.common_sql import LEDGER_ENTRIES, money

_AMOUNT = "sum(amount)::DECIMAL(18, 2) AS amount"

# Ledger entries for the reported party types: service, artist, label and host.
PARTY_ENTRIES = f"""(
    SELECT CASE book WHEN 'revenue' THEN 'service' WHEN 'artist' THEN 'artist'
                     ELSE earner_type END AS party_type,
           CASE WHEN book <> 'revenue' THEN party_id END AS party_id,
           year(month)::INT AS year, month, amount
    FROM {LEDGER_ENTRIES} LEFT JOIN earners ON earner_id = party_id
    WHERE book IN ('revenue', 'artist')
          OR (book = 'earner' AND earner_type IN ('label', 'host')))"""


def _report_query(party_type: str, *keys: str) -> str:
    return f"""
        SELECT {", ".join([*keys, _AMOUNT])} FROM {PARTY_ENTRIES}
        WHERE party_type = '{party_type}' GROUP BY ALL"""


REVENUE_TOTAL = _report_query("service")
REVENUE_MONTHLY = _report_query("service", "month")
REVENUE_ANNUAL = _report_query("service", "year")
LABEL_PAYMENTS_TOTAL = _report_query("label", "party_id AS earner_id")
LABEL_PAYMENTS_MONTHLY = _report_query("label", "party_id AS earner_id", "month")
LABEL_PAYMENTS_ANNUAL = _report_query("label", "party_id AS earner_id", "year")
HOST_PAYMENTS_TOTAL = _report_query("host", "party_id AS earner_id")
HOST_PAYMENTS_MONTHLY = _report_query("host", "party_id AS earner_id", "month")
HOST_PAYMENTS_ANNUAL = _report_query("host", "party_id AS earner_id", "year")
ARTIST_PAYMENTS_TOTAL = _report_query("artist", "party_id AS artist_id")
ARTIST_PAYMENTS_MONTHLY = _report_query("artist", "party_id AS artist_id", "month")
ARTIST_PAYMENTS_ANNUAL = _report_query("artist", "party_id AS artist_id", "year")

REVENUE_SUMMARY = f"""
    SELECT 'month' AS grain, year(month)::INT AS year, month, amount FROM ({REVENUE_MONTHLY})
    UNION ALL SELECT 'year', year, NULL, amount FROM ({REVENUE_ANNUAL})
    UNION ALL SELECT 'total', NULL, NULL, amount FROM ({REVENUE_TOTAL})"""

FINANCIAL_SUMMARY = f"""
    WITH entries AS {PARTY_ENTRIES}
    SELECT party_type, party_id, 'month' AS grain, year, month, {_AMOUNT} FROM entries GROUP BY ALL
    UNION ALL SELECT party_type, party_id, 'year', year, NULL, {_AMOUNT} FROM entries GROUP BY ALL
    UNION ALL SELECT party_type, party_id, 'total', NULL, NULL, {_AMOUNT} FROM entries GROUP BY ALL
"""

FINANCIAL_REPORT_EXPORT = f"""
    SELECT party_type || CASE grain WHEN 'month' THEN '_monthly' WHEN 'year' THEN '_annual'
                                    ELSE '_total' END AS report,
           CASE WHEN id IS NULL AND grain = 'total' THEN ''
                WHEN id IS NULL THEN period || ': '
                WHEN grain = 'total' THEN id || ': '
                ELSE id || ', ' || period || ': ' END || amount AS line
    FROM (SELECT *, replace(replace(party_id, chr(13), ' '), chr(10), ' ') AS id,
                 coalesce(strftime(month, '%b %Y'), printf('%04d', year), 'unknown') AS period
          FROM ({FINANCIAL_SUMMARY}))"""

MONTHLY_INCOME_STATEMENT = f"""
    SELECT *, {money("sum(net_revenue) OVER (PARTITION BY year(month) ORDER BY month)")}
              AS net_year_to_date
    FROM (
        SELECT month, {money("sum(amount)")} AS income,
               {money("sum(amount) FILTER (kind = 'earner/host')")} AS host_paid,
               {money("sum(amount) FILTER (kind = 'earner/label')")} AS label_paid,
               {money("sum(amount) FILTER (book = 'earner' AND kind !~ 'earner/(host|label)')")}
                   AS other_paid,
               {money("sum(amount) FILTER (book = 'revenue')")} AS net_revenue
        FROM (SELECT *, concat(book, '/', earner_type) AS kind
              FROM {LEDGER_ENTRIES} LEFT JOIN earners ON earner_id = party_id)
        WHERE book IN ('revenue', 'earner') AND month IS NOT NULL
        GROUP BY month)"""
