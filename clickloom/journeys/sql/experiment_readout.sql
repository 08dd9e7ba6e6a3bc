-- uses: accepted_line_parameters
WITH lines AS (
    SELECT uid, access_time, event_name, params['ab'] AS arm FROM accepted_line_parameters
), firsts AS (
    SELECT * FROM lines WHERE arm IS NOT NULL QUALIFY row_number() OVER (PARTITION BY uid ORDER BY access_time, arm) = 1
), arms AS (
    SELECT arm, count(*) AS visitors,
           count(*) FILTER (EXISTS (FROM lines l WHERE l.uid = f.uid AND l.arm <> f.arm)) AS switchers,
           count(*) FILTER (EXISTS (
               FROM lines l WHERE l.uid = f.uid AND l.event_name = 'e_ad' AND l.access_time >= f.access_time
           )) AS converters
    FROM firsts f GROUP BY arm
), compared AS (
    SELECT *, converters / visitors AS conversion_rate, first(arms) OVER (ORDER BY arm) AS control FROM arms
), pooled AS (
    SELECT *, (converters + control.converters) / (visitors + control.visitors) AS p FROM compared
)
SELECT arm, visitors, switchers, converters, conversion_rate,
       CASE WHEN arm <> control.arm THEN (conversion_rate - control.converters / control.visitors)
           / nullif(sqrt(p * (1 - p) * (1 / visitors + 1 / control.visitors)), 0) END AS z_score
FROM pooled
