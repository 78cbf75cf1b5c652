-- uses: parsed_visits
SELECT * EXCLUDE (start_day, stop_day, start_at, stop_at) FROM parsed_visits
