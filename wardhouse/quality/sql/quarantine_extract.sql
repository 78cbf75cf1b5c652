-- uses: screened_rows
SELECT feed, outcome, count(*) AS row_count FROM screened_rows GROUP BY ALL
