-- Penetration of each skill in a cell, the cell's share of the skill at its seniority, required share.
WITH active AS (
  SELECT v.id, r.role_code, r.role_name, v.seniority_level
  FROM vacancies v JOIN job_roles r ON v.role_id = r.id
  WHERE v.is_active
),
totals AS (
  SELECT role_code, role_name, seniority_level, count(DISTINCT id) AS n FROM active GROUP BY ALL
),
has AS (
  SELECT a.id, a.role_code, a.role_name, a.seniority_level, s.skill_slug, s.skill_name,
         bool_or(coalesce(l.is_required, false)) AS req
  FROM active a JOIN vacancy_skills l ON l.vacancy_id = a.id JOIN skill_catalog s ON s.id = l.skill_id
  GROUP BY ALL
),
counts AS (
  SELECT role_code, role_name, seniority_level, skill_slug, skill_name,
         count(*) AS c, count(*) FILTER (WHERE req) AS r
  FROM has GROUP BY ALL
),
skill_totals AS (
  SELECT seniority_level, skill_slug, count(DISTINCT id) AS k FROM has GROUP BY ALL
)
SELECT c.role_code, c.role_name, c.seniority_level, c.skill_slug, c.skill_name,
       c.c::BIGINT AS vacancy_count,
       (((20000 * c.c + t.n) // (2 * t.n)) / 10000.0)::DOUBLE AS skill_penetration_in_role,
       (((20000 * c.c + k.k) // (2 * k.k)) / 10000.0)::DOUBLE AS role_share_of_skill,
       (((20000 * c.r + c.c) // (2 * c.c)) / 10000.0)::DOUBLE AS required_share
FROM counts c
JOIN totals t USING (role_code, role_name, seniority_level)
JOIN skill_totals k USING (seniority_level, skill_slug)
