"""Reference SQL for the billing jobs."""

from tunetally.plans.common_sql import money

_SERVICES = f"""(
    SELECT party_id AS service_name, {money("sum(amount)")} AS balance
    FROM ledgers WHERE book = 'balance' GROUP BY party_id)"""

SUBSCRIPTION_CHARGES = f"""
    SELECT service_name, email, 6 AS month_number, 2024 AS year, {money("monthly_fee")} AS amount
    FROM subscribers WHERE is_active"""

SERVICE_STATEMENT = f"""
    SELECT service_name, balance, email, month_number, year, amount
    FROM {_SERVICES} LEFT JOIN ({SUBSCRIPTION_CHARGES}) USING (service_name)"""

SERVICE_DUES = f"""
    SELECT service_name, balance, sum(amount)::DECIMAL(18, 2) AS owed
    FROM ({SERVICE_STATEMENT}) GROUP BY service_name, balance"""

CREDIT_SERVICE_BALANCES = f"""
    SELECT service_name, {money("balance + coalesce(owed, 0)")} AS balance FROM ({SERVICE_DUES})"""

SUBSCRIBER_COHORTS = f"""
    SELECT service_name, date_trunc('month', registered_on)::DATE AS cohort,
           count(*) AS accounts, count(*) FILTER (is_active) AS active,
           {money("sum(monthly_fee) FILTER (is_active)")} AS monthly_fees,
           count(*) FILTER (is_active) / count(*) AS active_share
    FROM subscribers GROUP BY service_name, cohort"""
