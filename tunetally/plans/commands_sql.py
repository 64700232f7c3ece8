"""Reference SQL for the default command sequence."""

from tunetally.plans.common_sql import money
from tunetally.plans.settlement_sql import (
    TOTAL_EARNER_PAYOUTS,
    TOTAL_FEES,
    SETTLEMENT_CTES,
    TOTAL_ARTIST_PAYOUTS,
    book_total,
)

RUN_COMMAND_SEQUENCE = f"""{SETTLEMENT_CTES}
    SELECT step, command,
           {money(f"{book_total('revenue')} + collections * {TOTAL_FEES} - payouts * {TOTAL_EARNER_PAYOUTS}")}
               AS revenue_total,
           {money(f"{book_total('earner')} + payouts * {TOTAL_EARNER_PAYOUTS}")} AS earner_total,
           {money(f"{book_total('artist')} + payouts * {TOTAL_ARTIST_PAYOUTS}")} AS artist_total
    FROM (VALUES (1, 'collect_subscriptions', 1, 0), (2, 'pay_earners', 1, 1), (3, 'refresh', 1, 1),
                 (4, 'settle_month', 2, 2), (5, 'revenue_total', 2, 2))
         AS steps(step, command, collections, payouts)"""
