-- Each model's scaler (m, s) and coefficients (b) after 40 Newton steps. A step solves the four
-- equations of curvature (h) and gradient (g) by Gaussian elimination.
-- uses: model_cases
WITH RECURSIVE scalers AS (
    SELECT model, count(*) AS training_rows, count(*) FILTER (label = 1) AS positive_rows,
           avg(total_cost) AS m1, coalesce(nullif(stddev_pop(total_cost), 0), 1) AS s1,
           avg(encounter_count) AS m2, coalesce(nullif(stddev_pop(encounter_count), 0), 1) AS s2,
           avg(age) AS m3, coalesce(nullif(stddev_pop(age), 0), 1) AS s3
    FROM model_cases WHERE trains GROUP BY model HAVING count(DISTINCT label) = 2
), scaled AS MATERIALIZED (
    SELECT model, label AS y, (total_cost - m1) / s1 AS x1, (encounter_count - m2) / s2 AS x2,
           (age - m3) / s3 AS x3
    FROM model_cases JOIN scalers USING (model)
    WHERE trains
), newton(model, step, b0, b1, b2, b3) AS (
    SELECT model, 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM scalers
    UNION ALL
    SELECT model, step + 1, b0 - d0, b1 - d1, b2 - d2, b3 - d3
    FROM (
        SELECT *, (v3 - c23 * v2 / c22) / (c33 - c23 * c23 / c22) AS d3,
               (v2 - c23 * d3) / c22 AS d2, (u1 - a12 * d2 - a13 * d3) / a11 AS d1,
               (g0 - h01 * d1 - h02 * d2 - h03 * d3) / h00 AS d0
        FROM (
            SELECT *, h11 - h01 * h01 / h00 AS a11, h12 - h01 * h02 / h00 AS a12,
                   h13 - h01 * h03 / h00 AS a13, g1 - h01 * g0 / h00 AS u1,
                   h22 - h02 * h02 / h00 - a12 * a12 / a11 AS c22,
                   h23 - h02 * h03 / h00 - a12 * a13 / a11 AS c23,
                   h33 - h03 * h03 / h00 - a13 * a13 / a11 AS c33,
                   g2 - h02 * g0 / h00 - a12 * u1 / a11 AS v2,
                   g3 - h03 * g0 / h00 - a13 * u1 / a11 AS v3
            FROM (
                SELECT model, step, b0, b1, b2, b3, sum(p - y) AS g0, sum((p - y) * x1) + b1 AS g1,
                       sum((p - y) * x2) + b2 AS g2, sum((p - y) * x3) + b3 AS g3, sum(w) AS h00,
                       sum(w * x1) AS h01, sum(w * x2) AS h02, sum(w * x3) AS h03,
                       sum(w * x1 * x1) + 1 AS h11, sum(w * x1 * x2) AS h12,
                       sum(w * x1 * x3) AS h13, sum(w * x2 * x2) + 1 AS h22,
                       sum(w * x2 * x3) AS h23, sum(w * x3 * x3) + 1 AS h33
                FROM (
                    SELECT *, 1 / (1 + exp(-b0 - b1 * x1 - b2 * x2 - b3 * x3)) AS p,
                           p * (1 - p) AS w
                    FROM newton JOIN scaled USING (model)
                    WHERE step < 40
                )
                GROUP BY model, step, b0, b1, b2, b3
            )
        )
    )
)
SELECT * EXCLUDE (step) FROM newton JOIN scalers USING (model) WHERE step = 40
