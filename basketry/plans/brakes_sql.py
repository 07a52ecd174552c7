"""DuckDB statements that state what the braking-run jobs return."""

BRAKE_LINEAR_FIT_SQL = r"""
WITH b AS (SELECT * FROM brake_tests WHERE dist IS NOT NULL),
c AS (SELECT count(*) AS n, regr_slope(dist, speed) AS slope, regr_intercept(dist, speed) AS intercept,
             corr(speed, dist) AS r FROM b)
SELECT n, slope, intercept, r, (SELECT sqrt(avg(pow(dist - (intercept + slope * speed), 2))) FROM b) AS rmse FROM c
"""

SPLIT_CTE = r"""
r AS (SELECT *, row_number() OVER (ORDER BY md5('1234:' || run_label), run_label) AS rk,
             count(*) OVER () AS n FROM brake_tests WHERE dist IS NOT NULL),
s AS (SELECT *, CASE WHEN rk <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS side FROM r),
c AS (SELECT regr_slope(dist, speed) AS slope, regr_intercept(dist, speed) AS intercept FROM s WHERE side = 'train'),
f AS (SELECT s.*, c.intercept + c.slope * s.speed AS fitted, c.slope, c.intercept FROM s, c)
"""

BRAKE_SPLIT_SIDES_SQL = "WITH " + SPLIT_CTE + "SELECT run_label, side, speed, dist, fitted FROM f"

BRAKE_LINEAR_JOB_SQL = "WITH " + SPLIT_CTE + r"""
SELECT count(*) FILTER (WHERE side = 'train') AS n_train, count(*) FILTER (WHERE side = 'test') AS n_test,
       any_value(slope) AS slope, any_value(intercept) AS intercept,
       sqrt(avg(pow(dist - fitted, 2)) FILTER (WHERE side = 'train')) AS rmse_train,
       sqrt(avg(pow(dist - fitted, 2)) FILTER (WHERE side = 'test')) AS rmse_test
FROM f
"""

BRAKE_CSV_ROUNDTRIP_SQL = "SELECT run_label AS _c0, speed, dist FROM brake_tests"
