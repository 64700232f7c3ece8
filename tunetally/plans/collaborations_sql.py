"""Reference SQL for the collaboration jobs that have exact results."""

_LINKS = """
    invited AS (
        SELECT artist_id, guest_id FROM song_credits
        WHERE artist_id IN (SELECT artist_id FROM artists)
              AND guest_id IN (SELECT artist_id FROM artists)),
    links(one, other) AS (FROM invited UNION SELECT guest_id, artist_id FROM invited)"""

COLLABORATION_GROUPS = f"""
    WITH RECURSIVE {_LINKS},
    reached(artist_id, start) AS (
        SELECT artist_id, artist_id FROM artists
        UNION SELECT other, start FROM reached JOIN links ON one = artist_id WHERE start < other)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT artist_id, min(start) AS group_id FROM reached GROUP BY artist_id)"""

COLLABORATION_DISTANCE = f"""
    WITH RECURSIVE {_LINKS},
    levels(hops, members, seen) AS (
        (SELECT 0, [artist_id], [artist_id] FROM artists
         ORDER BY monthly_listeners DESC, artist_id LIMIT 1)
        UNION ALL
        SELECT hops + 1, list(DISTINCT other), seen || list(DISTINCT other)
        FROM levels JOIN links ON list_contains(members, one) AND NOT list_contains(seen, other)
        GROUP BY hops, seen)
    SELECT artist_id, hops
    FROM artists
    LEFT JOIN (SELECT hops, unnest(members) AS artist_id FROM levels) USING (artist_id)"""
