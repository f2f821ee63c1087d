WITH RECURSIVE dated AS (
    SELECT member_id, unnest(['join', 'expiration']) AS kind, unnest([join_date, expiration_date]) AS day,
           @folded(member_name) AS name
    FROM dim_members WHERE trim(member_name, ' ') <> ''
),
-- levenshtein counts bytes, so it only narrows the pairs; the cut compares code points.
near AS (
    SELECT a.member_id AS a, b.member_id AS b, a.name AS longer, b.name AS shorter
    FROM dated AS a JOIN dated AS b USING (kind, day)
    WHERE a.member_id <> b.member_id AND length(a.name) - length(b.name) IN (0, 1) AND levenshtein(a.name, b.name) <= 4
),
links AS (
    SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM near
    WHERE list_bool_or([
        starts_with(shorter, left(longer, cut - 1)) AND ends_with(shorter, substr(longer, cut + 1))
        FOR cut IN generate_series(1, length(longer))
    ])
),
reach (member_id, other) AS (
    SELECT member_id, member_id FROM dim_members
    UNION
    SELECT member_id, b FROM reach JOIN links ON other = a
)
SELECT member_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY member_id
