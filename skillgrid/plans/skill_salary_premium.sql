-- Median comparable salary with versus without each skill within every cell.
WITH active AS (
  SELECT v.id, r.role_code, r.role_name, v.seniority_level
  FROM vacancies v JOIN job_roles r ON v.role_id = r.id
  WHERE v.is_active
),
obs AS (
  SELECT a.id, a.role_code, a.role_name, a.seniority_level,
         (CASE WHEN s.salary_from IS NOT NULL AND s.salary_to IS NOT NULL THEN
           sign((s.salary_from * 100)::BIGINT + (s.salary_to * 100)::BIGINT)
           * ((abs((s.salary_from * 100)::BIGINT + (s.salary_to * 100)::BIGINT) + 1) // 2) / 100.0
         ELSE coalesce(s.salary_from, s.salary_to) END)::DECIMAL(12,2) AS mid
  FROM active a JOIN salary_info s ON s.vacancy_id = a.id
  WHERE s.currency_code = 'RUB' AND s.salary_period = 'month'
    AND coalesce(s.salary_from, s.salary_to) IS NOT NULL
),
has AS (
  SELECT DISTINCT l.vacancy_id AS id, k.skill_slug, k.skill_name
  FROM vacancy_skills l JOIN skill_catalog k ON k.id = l.skill_id
),
universe AS (
  SELECT DISTINCT o.role_code, o.role_name, o.seniority_level, h.skill_slug, h.skill_name
  FROM obs o JOIN has h ON h.id = o.id
),
paired AS (
  SELECT u.*, o.mid, (h.id IS NOT NULL) AS with_skill
  FROM universe u
  JOIN obs o USING (role_code, role_name, seniority_level)
  LEFT JOIN has h ON h.id = o.id AND h.skill_slug = u.skill_slug AND h.skill_name = u.skill_name
),
stats AS (
  SELECT role_code, role_name, seniority_level, skill_slug, skill_name,
         count(*) FILTER (WHERE with_skill) AS nw,
         count(*) FILTER (WHERE NOT with_skill) AS nwo,
         round(quantile_cont(mid::DOUBLE, 0.5) FILTER (WHERE with_skill) * 1000)::BIGINT AS mw,
         round(quantile_cont(mid::DOUBLE, 0.5) FILTER (WHERE NOT with_skill) * 1000)::BIGINT AS mwo
  FROM paired GROUP BY ALL
)
SELECT role_code, role_name, seniority_level, skill_slug, skill_name,
       nw::BIGINT AS vacancies_with_skill, nwo::BIGINT AS vacancies_without_skill,
       (mw / 1000.0)::DOUBLE AS median_salary_with_skill,
       (mwo / 1000.0)::DOUBLE AS median_salary_without_skill,
       (sign(mw - mwo) * ((abs(mw - mwo) * 2 + 10) // 20) / 100.0)::DOUBLE AS salary_premium_abs,
       CASE WHEN mwo <> 0 THEN
         (sign(mw - mwo) * sign(mwo) * ((20000 * abs(mw - mwo) + abs(mwo)) // (2 * abs(mwo))) / 10000.0)::DOUBLE
       END AS salary_premium_pct
FROM stats WHERE nw > 0 AND nwo > 0
