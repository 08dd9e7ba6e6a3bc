-- The stored traffic totals under their members' names.
SELECT calendar, country, province, city, nu, uv, pv, sn, on_count, created
FROM stored_location_flow
JOIN dimension_date d ON d.id = date_dimension_id JOIN dimension_location l ON l.id = location_dimension_id
