-- Names spread only from actors who come before all their co-stars; a group's first name is one.
WITH RECURSIVE links AS MATERIALIZED ({{costar_links}}), reached (actor, origin) AS (
    SELECT actor, actor FROM videos_by_actor
    WHERE actor NOT IN (SELECT actor FROM links WHERE costar < actor)
    UNION
    SELECT costar, origin FROM reached JOIN links USING (actor) WHERE origin < costar
)
SELECT actor, group_actor, count(*) OVER (PARTITION BY group_actor) AS group_size
FROM (SELECT actor, min(origin) AS group_actor FROM reached GROUP BY ALL)
