"""Reference SQL for the expected results of the statement and audit jobs."""

from tunetally.plans.common_sql import (
    ARTIST_LINES,
    LEDGER_ENTRIES,
    HOST_LINES,
    HOSTS,
    JUNE,
    LABEL_LINES,
    LABELS,
    LISTED_HOSTS,
    LOGGED_PLAYS,
    MAIN_CREDITS,
    money,
    performer_shares,
)

EPISODE_PAYOUTS = f"""
    SELECT episode_id, earner_id, {JUNE} AS month, {money("amount")} AS amount FROM {HOST_LINES}"""

PODCAST_SCORECARD = f"""
    SELECT podcast_id, coalesce(e.total, 0) AS episode_total,
           coalesce(e.listens, 0)::BIGINT AS listens, coalesce(e.ads, 0)::BIGINT AS ads,
           coalesce(h.total, 0) AS host_count, {money("cost")} AS host_cost,
           CASE WHEN e.listens > 0 THEN coalesce(cost, 0)::DOUBLE / e.listens END AS cost_per_listen
    FROM podcasts
    LEFT JOIN (SELECT podcast_id, count(*) AS total, sum(listens) AS listens, sum(ad_count) AS ads
               FROM episodes GROUP BY podcast_id) e USING (podcast_id)
    LEFT JOIN (SELECT podcast_id, count(*) AS total
               FROM {LISTED_HOSTS} JOIN {HOSTS} USING (earner_id)
               GROUP BY podcast_id) h USING (podcast_id)
    LEFT JOIN (SELECT podcast_id, sum(amount) AS cost
               FROM {HOST_LINES} GROUP BY podcast_id) USING (podcast_id)"""

SONG_ROYALTY_LINES = f"""
    SELECT label_id, artist_id, song_id, {JUNE} AS month, {money("amount")} AS amount
    FROM {LABEL_LINES}"""

UNPAYABLE_ROYALTIES = f"""
    SELECT song_id, artist_id, label_id,
           CASE WHEN artist_id IS NULL THEN 'no_main_credit'
                WHEN artist_name IS NULL THEN 'unknown_artist' ELSE 'unknown_label' END AS reason,
           {money("royalty_rate * current_plays")} AS amount
    FROM songs LEFT JOIN {MAIN_CREDITS} USING (song_id) LEFT JOIN artists USING (artist_id)
    LEFT JOIN {LABELS} ON earner_id = label_id
    WHERE earner_id IS NULL AND amount <> 0"""

LABEL_ROYALTIES_BY_SERVICE = f"""
    SELECT service_name, earner_id, {JUNE} AS month, {money("sum(amount)")} AS amount
    FROM {LABELS} LEFT JOIN {LABEL_LINES} ON label_id = earner_id
    GROUP BY service_name, earner_id"""

LABEL_STATEMENT = f"""
    SELECT earner_id, label_name,
           (SELECT count(*) FROM artists WHERE artists.label_id = earner_id) AS artist_count,
           coalesce(song_total, 0) AS song_count,
           {money("due")} AS owed, {money("unflagged")} AS owed_unflagged,
           {money("this_year")} AS paid_2024, {money("ever")} AS paid_total
    FROM {LABELS}
    LEFT JOIN (SELECT label_id, count(DISTINCT song_id) AS song_total, sum(amount) AS due,
                      sum(amount) FILTER (NOT royalty_paid) AS unflagged
               FROM {LABEL_LINES} GROUP BY label_id) ON label_id = earner_id
    LEFT JOIN (SELECT party_id, sum(amount) FILTER (year(month) = 2024) AS this_year,
                      sum(amount) AS ever
               FROM {LEDGER_ENTRIES} WHERE book = 'earner' GROUP BY party_id) ON party_id = earner_id"""

ARTIST_ROYALTY_STATEMENT = f"""
    SELECT artist_id, song_id,
           EXISTS (FROM song_credits c WHERE c.song_id = s.song_id
                   AND c.artist_id = s.artist_id AND c.guest_id IS NULL) AS is_main,
           performers, {money("pool")} AS pool, {money("amount")} AS amount
    FROM {ARTIST_LINES} s"""


def _payment_mismatches_query(expected_query: str, book: str, payee_column: str) -> str:
    return f"""
        SELECT party_id AS {payee_column}, month, {money("due")} AS expected, {money("entered")} AS paid,
               {money("coalesce(entered, 0) - coalesce(due, 0)")} AS difference
        FROM ({expected_query})
        FULL JOIN (SELECT party_id, month, sum(amount) AS entered FROM {LEDGER_ENTRIES}
                   WHERE book = '{book}' GROUP BY party_id, month) USING (party_id, month)
        WHERE month < {JUNE} AND coalesce(entered, 0) <> coalesce(due, 0)"""


_LABEL_PARTS = f"""
    SELECT label_id AS party_id, month, round(sum(royalty_rate * plays) * 0.3, 2) AS due
    FROM {LABEL_LINES} JOIN {LOGGED_PLAYS} USING (song_id) GROUP BY label_id, month"""

_MONTHLY_GROSSES = f"""(
    SELECT song_id, month, royalty_rate * sum(plays)::BIGINT AS gross
    FROM {LOGGED_PLAYS} JOIN songs USING (song_id) GROUP BY song_id, month, royalty_rate)"""

_ARTIST_PARTS = f"""
    SELECT artist_id AS party_id, month, sum(amount) AS due
    FROM {performer_shares(_MONTHLY_GROSSES)} GROUP BY artist_id, month"""

AUDIT_LABEL_PAYMENTS = f"""
    SELECT * FROM ({_payment_mismatches_query(_LABEL_PARTS, "earner", "earner_id")})
    WHERE earner_id IN (SELECT earner_id FROM {LABELS})"""

AUDIT_ARTIST_PAYMENTS = _payment_mismatches_query(_ARTIST_PARTS, "artist", "artist_id")
