-- A calendar row for every day that a readable time can have.
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d::DATE AS full_date, year(d)::INT AS year,
       month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
       isodow(d) IN (6, 7) AS is_weekend
FROM generate_series(DATE '1678-01-01', DATE '2261-12-31', INTERVAL 1 DAY) days(d)
