-- uses: all_days, parsed_visits
SELECT * FROM all_days
WHERE full_date >= (SELECT coalesce(min(start_day), DATE '2000-01-01') FROM parsed_visits)
  AND full_date <= (SELECT coalesce(max(stop_day), DATE '2030-12-31') FROM parsed_visits)
