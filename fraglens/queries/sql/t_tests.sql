-- A t-test per `subject` of a relation `observations` (subject, class_name, value), which the user supplies.
-- The p-value integrates Student's density numerically: with x = sqrt(df) * tan(angle) it is cos(angle)^(df - 1).
WITH moments AS (
    SELECT subject,
           count(value) FILTER (class_name = 'als') AS n_als, count(value) FILTER (class_name = 'ctrl') AS n_ctrl,
           avg(value) FILTER (class_name = 'als') AS als_mean, avg(value) FILTER (class_name = 'ctrl') AS ctrl_mean,
           n_als + n_ctrl - 2 AS df,
           CASE WHEN count(DISTINCT (class_name, value)) FILTER (class_name IS NOT NULL AND value IS NOT NULL) > 2
                THEN sqrt((n_als * var_pop(value) FILTER (class_name = 'als')
                           + n_ctrl * var_pop(value) FILTER (class_name = 'ctrl')) / df) END AS pooled_sd
    FROM observations
    GROUP BY subject
), statistics AS (
    SELECT *, (ctrl_mean - als_mean) / pooled_sd / sqrt(1 / n_als + 1 / n_ctrl) AS raw_t,
           CASE WHEN abs(raw_t) < 1e-9 THEN 0 ELSE raw_t END AS t_stat,
           atan(abs(t_stat) / sqrt(greatest(df, 1))) AS tail_start,
           least(pi() / 2, 12 / sqrt(greatest(df, 1))) AS whole_width,
           least(pi() / 2 - tail_start, whole_width, 60 / greatest(df * tan(tail_start), 1)) AS tail_width
    FROM moments
), integrals AS (
    SELECT subject,
           sum(weight * tail_width * pow(abs(cos(tail_start + tail_width * step / 4000)), df - 1))
               / sum(weight * whole_width * pow(abs(cos(whole_width * step / 4000)), df - 1)) AS tail
    FROM (SELECT *, CASE WHEN step IN (0, 4000) THEN 1 ELSE 2 + 2 * (step % 2) END AS weight
          FROM (SELECT *, unnest(range(4001)) AS step FROM statistics WHERE t_stat IS NOT NULL))
    GROUP BY subject
), tests AS (
    SELECT *, CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value, count(p_value) OVER () AS n_tests,
           p_value * n_tests / row_number() OVER (ORDER BY p_value NULLS LAST) AS scaled
    FROM statistics LEFT JOIN integrals USING (subject)
)
SELECT subject, n_als, n_ctrl, als_mean, ctrl_mean, pooled_sd, t_stat, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(p_value * n_tests, 1) END AS p_bonferroni,
       min(scaled) OVER (ORDER BY p_value DESC NULLS FIRST) AS q_value
FROM tests
