-- Volume, salary coverage, median and mean comparable salary of intern and junior cells.
WITH active AS (
  SELECT v.id, r.role_code, r.role_name, v.seniority_level
  FROM vacancies v JOIN job_roles r ON v.role_id = r.id
  WHERE v.is_active AND v.seniority_level IN ('intern', 'junior')
),
obs AS (
  SELECT vacancy_id AS id,
         (CASE WHEN salary_from IS NOT NULL AND salary_to IS NOT NULL THEN
           sign((salary_from * 100)::BIGINT + (salary_to * 100)::BIGINT)
           * ((abs((salary_from * 100)::BIGINT + (salary_to * 100)::BIGINT) + 1) // 2) / 100.0
         ELSE coalesce(salary_from, salary_to) END)::DECIMAL(12,2) AS mid
  FROM salary_info
  WHERE currency_code = 'RUB' AND salary_period = 'month'
    AND coalesce(salary_from, salary_to) IS NOT NULL
),
totals AS (
  SELECT role_code, role_name, seniority_level, count(DISTINCT id) AS n FROM active GROUP BY ALL
),
stats AS (
  SELECT a.role_code, a.role_name, a.seniority_level,
         count(DISTINCT a.id) AS sv,
         quantile_cont(o.mid::DOUBLE, 0.5) AS med,
         sum((o.mid * 100)::HUGEINT) AS s, count(o.mid) AS c
  FROM active a JOIN obs o ON o.id = a.id GROUP BY ALL
)
SELECT t.role_code, t.role_name, t.seniority_level,
       t.n::BIGINT AS total_vacancies,
       coalesce(s.sv, 0)::BIGINT AS salary_vacancies,
       (((20000 * coalesce(s.sv, 0) + t.n) // (2 * t.n)) / 10000.0)::DOUBLE AS salary_coverage,
       (s.med::DECIMAL(13,3))::DOUBLE AS median_salary_mid,
       CASE WHEN s.c > 0 THEN (sign(s.s) * ((2 * abs(s.s) + s.c) // (2 * s.c)) / 100.0)::DOUBLE END AS average_salary_mid
FROM totals t LEFT JOIN stats s USING (role_code, role_name, seniority_level)
