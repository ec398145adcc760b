WITH once AS (
    SELECT DISTINCT CAST(regexp_extract(topic, '^fixture_(\d+)$', 1) AS BIGINT) AS fixture_id, value, timestamp
    FROM stat_messages
    WHERE json_valid(value) AND json_array_length(value, '$.statistics') > 0
), entries AS (
    SELECT m.fixture_id, m.value, m.timestamp, CAST(m.value ->> '$.minute' AS INT) AS minute, s.side, e.pos, s.stats[e.pos] ->> '$.type' AS stat,
        CAST(split_part(coalesce(s.stats[e.pos] ->> '$.value', '0'), '%', 1) AS BIGINT) AS change
    FROM once m,
        (SELECT 0 AS side UNION ALL SELECT 1) sides,
        LATERAL (SELECT sides.side AS side, CAST(json_extract(m.value, '$.statistics[' || sides.side || '].statistics') AS JSON[]) AS stats) s,
        LATERAL (SELECT unnest(range(1, coalesce(len(s.stats), 0) + 1)) AS pos) e
), last AS (
    SELECT fixture_id, side, stat, arg_max(change, pos) AS change
    FROM entries GROUP BY fixture_id, value, timestamp, side, stat
), totals AS (
    SELECT fixture_id,
        CAST(coalesce(sum(change) FILTER (side = 0 AND stat = 'Total Shots'), 0) AS BIGINT) AS home_shots,
        CAST(coalesce(sum(change) FILTER (side = 0 AND stat = 'Shots on Goal'), 0) AS BIGINT) AS home_shots_on_goal,
        CAST(coalesce(sum(change) FILTER (side = 0 AND stat = 'Ball Possession'), 0) AS BIGINT) AS home_possession,
        CAST(coalesce(sum(change) FILTER (side = 0 AND stat = 'Corner Kicks'), 0) AS BIGINT) AS home_corners,
        CAST(coalesce(sum(change) FILTER (side = 0 AND stat = 'Yellow Cards'), 0) AS BIGINT) AS home_yellow_cards,
        CAST(coalesce(sum(change) FILTER (side = 0 AND stat = 'Red Cards'), 0) AS BIGINT) AS home_red_cards,
        CAST(coalesce(sum(change) FILTER (side = 1 AND stat = 'Total Shots'), 0) AS BIGINT) AS away_shots,
        CAST(coalesce(sum(change) FILTER (side = 1 AND stat = 'Shots on Goal'), 0) AS BIGINT) AS away_shots_on_goal,
        CAST(coalesce(sum(change) FILTER (side = 1 AND stat = 'Ball Possession'), 0) AS BIGINT) AS away_possession,
        CAST(coalesce(sum(change) FILTER (side = 1 AND stat = 'Corner Kicks'), 0) AS BIGINT) AS away_corners,
        CAST(coalesce(sum(change) FILTER (side = 1 AND stat = 'Yellow Cards'), 0) AS BIGINT) AS away_yellow_cards,
        CAST(coalesce(sum(change) FILTER (side = 1 AND stat = 'Red Cards'), 0) AS BIGINT) AS away_red_cards
    FROM last GROUP BY fixture_id
), listed AS (
    SELECT f.fixture.id AS id, arg_max(struct_pack(round := f.league.round, home := f.teams.home.name, away := f.teams.away.name), struct_pack(m := modified, p := path)) AS f
    FROM (SELECT path, modified, unnest(response) AS f FROM catalog_pages) GROUP BY f.fixture.id
)
SELECT m.fixture_id, f.round, f.home AS home_team, f.away AS away_team, m.minute, 
    coalesce(home_shots, 0) AS home_shots,
    coalesce(home_shots_on_goal, 0) AS home_shots_on_goal,
    coalesce(home_possession, 0) AS home_possession,
    coalesce(home_corners, 0) AS home_corners,
    coalesce(home_yellow_cards, 0) AS home_yellow_cards,
    coalesce(home_red_cards, 0) AS home_red_cards,
    coalesce(away_shots, 0) AS away_shots,
    coalesce(away_shots_on_goal, 0) AS away_shots_on_goal,
    coalesce(away_possession, 0) AS away_possession,
    coalesce(away_corners, 0) AS away_corners,
    coalesce(away_yellow_cards, 0) AS away_yellow_cards,
    coalesce(away_red_cards, 0) AS away_red_cards
FROM (SELECT fixture_id, max(CAST(value ->> '$.minute' AS INT)) AS minute FROM once GROUP BY fixture_id) m
LEFT JOIN totals t ON t.fixture_id = m.fixture_id
LEFT JOIN listed ON listed.id = m.fixture_id
