-- uses: stored_flow_facts, location_flow
SELECT calendar, country, province, city, coalesce(f.nu, s.nu) AS nu, coalesce(f.uv, s.uv) AS uv,
       coalesce(f.pv, s.pv) AS pv, coalesce(f.sn, s.sn) AS sn, coalesce(f.on_count, s.on_count) AS on_count,
       coalesce(created, calendar) AS created
FROM stored_flow_facts s
FULL JOIN (SELECT *, CAST(event_date AS VARCHAR) AS calendar FROM location_flow) f
USING (calendar, country, province, city)
