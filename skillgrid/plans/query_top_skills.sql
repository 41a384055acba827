-- Top skills of every cell up to rank 10, numbered by role, seniority and rank.
WITH top AS (
WITH active AS (
  SELECT v.id, r.role_code, r.role_name, v.seniority_level
  FROM vacancies v JOIN job_roles r ON v.role_id = r.id
  WHERE v.is_active
),
totals AS (
  SELECT role_code, role_name, seniority_level, count(DISTINCT id) AS n FROM active GROUP BY ALL
),
has AS (
  SELECT DISTINCT a.id, a.role_code, a.role_name, a.seniority_level, s.skill_slug, s.skill_name
  FROM active a JOIN vacancy_skills l ON l.vacancy_id = a.id JOIN skill_catalog s ON s.id = l.skill_id
),
counts AS (
  SELECT role_code, role_name, seniority_level, skill_slug, skill_name, count(*) AS c FROM has GROUP BY ALL
)
SELECT c.role_code, c.role_name, c.seniority_level, c.skill_slug, c.skill_name,
       c.c::BIGINT AS vacancy_count,
       (((20000 * c.c + t.n) // (2 * t.n)) / 10000.0)::DOUBLE AS vacancy_share,
       row_number() OVER (PARTITION BY c.role_code, c.role_name, c.seniority_level
                          ORDER BY c.c DESC, c.skill_name COLLATE "binary", c.skill_slug COLLATE "binary")::BIGINT AS skill_rank
FROM counts c JOIN totals t USING (role_code, role_name, seniority_level)
)
SELECT *, row_number() OVER (ORDER BY role_code, seniority_level, skill_rank)::BIGINT AS position
FROM top WHERE skill_rank <= 10
