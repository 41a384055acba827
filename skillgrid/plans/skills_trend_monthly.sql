-- Count and share of each skill per UTC month and (role, seniority) cell.
WITH active AS (
  SELECT v.id, r.role_code, r.role_name, v.seniority_level,
         date_trunc('month', (coalesce(v.published_at, v.collected_at) AT TIME ZONE 'UTC'))::DATE AS month_start
  FROM vacancies v JOIN job_roles r ON v.role_id = r.id
  WHERE v.is_active
),
totals AS (
  SELECT month_start, role_code, role_name, seniority_level, count(DISTINCT id) AS n FROM active GROUP BY ALL
),
has AS (
  SELECT DISTINCT a.id, a.month_start, a.role_code, a.role_name, a.seniority_level, s.skill_slug, s.skill_name
  FROM active a JOIN vacancy_skills l ON l.vacancy_id = a.id JOIN skill_catalog s ON s.id = l.skill_id
),
counts AS (
  SELECT month_start, role_code, role_name, seniority_level, skill_slug, skill_name, count(*) AS c FROM has GROUP BY ALL
)
SELECT c.month_start, c.role_code, c.role_name, c.seniority_level, c.skill_slug, c.skill_name,
       c.c::BIGINT AS vacancy_count,
       (((20000 * c.c + t.n) // (2 * t.n)) / 10000.0)::DOUBLE AS vacancy_share
FROM counts c JOIN totals t USING (month_start, role_code, role_name, seniority_level)
