"""Default business parameters for jobs."""

from datetime import date

# The current accounting month: plays are still being counted and it has not been settled yet.
OPEN_MONTH = date(2024, 6, 1)

# Percentage of a song's gross royalties paid to its performers. The label keeps the rest.
ARTIST_PERCENT = 70
