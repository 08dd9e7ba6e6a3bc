-- uses: location_flow, stored_flow_facts
WITH signed AS (
    SELECT CAST(event_date AS VARCHAR) AS calendar, * EXCLUDE (event_date), 1 AS sign FROM location_flow
    UNION ALL
    SELECT * EXCLUDE (created), -1 FROM stored_flow_facts
    WHERE calendar IN (SELECT CAST(event_date AS VARCHAR) FROM location_flow)
), gaps AS (
    SELECT calendar, country, province, city, sum(sign) AS sides,
           CAST(sum(sign * nu) AS BIGINT) AS nu_gap, CAST(sum(sign * uv) AS BIGINT) AS uv_gap,
           CAST(sum(sign * pv) AS BIGINT) AS pv_gap, CAST(sum(sign * sn) AS BIGINT) AS sn_gap,
           CAST(sum(sign * on_count) AS BIGINT) AS on_gap
    FROM signed GROUP BY 1, 2, 3, 4
)
SELECT calendar, country, province, city,
       CASE WHEN sides = 1 THEN 'missing' WHEN sides = -1 THEN 'surplus'
            WHEN [nu_gap, uv_gap, pv_gap, sn_gap, on_gap] = [0, 0, 0, 0, 0] THEN 'equal' ELSE 'differs' END AS status,
       nu_gap, uv_gap, pv_gap, sn_gap, on_gap
FROM gaps
