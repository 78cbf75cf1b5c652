-- uses: diabetes_members
WITH entries AS (
    SELECT date_trunc('month', first_onset)::DATE AS entered FROM diabetes_members
), months AS (
    SELECT unnest(generate_series(min(entered), max(entered), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM entries
)
SELECT month_start,
       (SELECT count(*) FROM entries WHERE entered = month_start) AS new_members,
       (SELECT count(*) FROM entries WHERE entered <= month_start) AS total_members
FROM months
