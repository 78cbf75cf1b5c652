-- The visit fact with its days and instants.
-- uses: visit_versions
SELECT * EXCLUDE (update_id, extract_date) FROM visit_versions WHERE update_id IS NULL
