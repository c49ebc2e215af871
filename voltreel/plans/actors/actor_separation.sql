-- Each level holds the actors at that distance and those one link nearer.
WITH RECURSIVE links AS MATERIALIZED ({{costar_links}}), levels (hops, actor, outermost) AS (
    SELECT DISTINCT 0, actor, true FROM videos_by_actor WHERE actor = 'Orvane Teskilo'
    UNION ALL
    SELECT DISTINCT * FROM (
        SELECT hops + 1, costar, true FROM levels JOIN links USING (actor)
        WHERE outermost AND costar NOT IN (SELECT actor FROM levels)
        UNION ALL
        SELECT hops + 1, actor, false FROM levels WHERE outermost
    )
)
SELECT actor, hops
FROM (SELECT DISTINCT actor FROM videos_by_actor)
LEFT JOIN (SELECT * FROM levels WHERE outermost) USING (actor)
